"""pitchlens: Spark-native first-pitch analysis of ordered pitch logs."""
