"""Operators that prepare text and vectors for training language models."""

from pitchlens.functions.shipping import ship_by_value

ship_by_value(__name__)
