"""Text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlens.llm import bpe, credentials, licences, pii, simhash, substrings

ODD = [None, "", " \t\n", "a" * 20_000, "same text here now", "same text here now", "é 😀 ΑΣ İ 漢字 \x1c x", "it's <|endoftext|>don't 12½"]


def test_tokens_equal_the_library_and_decode(spark, documents, word_tokenizer):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abehinorst'.! é<|>Σ̈ͅ字") for _ in range(200)) for _ in range(60)]
    library = Tokenizer.from_str(word_tokenizer)
    ids = documents(texts).select("doc_id", bpe.encoder(word_tokenizer)("text").alias("ids"))
    for row in ids.select("doc_id", "ids", bpe.decoder(word_tokenizer)("ids").alias("back")).collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.back == library.decode(expected, skip_special_tokens=False)


def test_near_duplicate_groups_equal_all_pairs(spark, documents):
    rng = random.Random(2)
    base = [[rng.choice("alpha beta gamma delta epsilon zeta".split()) + str(rng.randint(0, 40)) for _ in range(150)] for _ in range(8)]
    texts = ODD + [" ".join(w if rng.random() > 0.004 else "new" for w in rng.choice(base)) for _ in range(150)]
    prints = [simhash.fingerprint_of(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    found = simhash.near_duplicate_groups(documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {n: (f"{p:016x}", group[n]) for n, p in enumerate(prints)}
    assert len(set(group)) < len(texts) - 50
    kept = simhash.keep_one_of_each_group(documents(texts))
    assert kept.columns == documents(texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_one_of_each_group_is_kept_whatever_the_ids(spark, documents):
    rng = random.Random(8)
    distance = lambda a, b: (simhash.fingerprint_of(a, 3) ^ simhash.fingerprint_of(b, 3)).bit_count()
    text = lambda: " ".join(f"w{rng.randint(0, 3000)}" for _ in range(300))
    edited = lambda t: " ".join("new" + w if n == at else w for at in [rng.randrange(300)] for n, w in enumerate(t.split(" ")))
    chains = ((a, b, edited(b)) for _ in iter(int, 1) for a in [text()] for b in [edited(a)])
    left, bridge, right = next(c for c in chains if distance(*c[:2]) <= 3 and distance(*c[1:]) <= 3 and distance(c[0], c[2]) > 3)
    alone, first, second = text(), text(), text()
    texts, ids = [left, bridge, right, alone, alone, first, second, second], [1, None, 2, None, None, 3, 3, 3]
    rows = documents(texts).withColumn("doc_id", F.element_at(F.array(*map(F.lit, ids)), F.col("doc_id").cast("int") + 1).cast("long"))
    kept = simhash.keep_one_of_each_group(rows).collect()
    assert sorted(r.text for r in kept) == sorted([left, alone, first, second])


# Credentials and personal data below are invented.
FORMS = ["password", "TOKEN", "=", ": ", "'", '"', " ", "AKIA", "ABCDEF0123456789ZZ", "0a9f" * 7, "@", "a.b", "x.com", ".", "1", "456",
         "192.168.0.1", "+1 (", "4111 1111 1111 1111", "-", "é", "😀", "\n", "api_key", "255.", "0001.", "_"]


def digest(found: list[tuple[int, int, int]], kinds: list[str]) -> str:
    return hashlib.sha256(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in found).encode()).hexdigest()


def test_known_credentials_equal_plain_patterns(spark, documents):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(FORMS) for _ in range(40)) for _ in range(400)]
    rules = [(re.compile(credentials.ASSIGNMENT), lambda m: len(m[2]) >= 6), (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
             (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    for row in credentials.secret_report(documents(texts)).collect():
        text = texts[row.doc_id] or ""
        found = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in p.finditer(text) if ok(m))
        assert row.base_sha256 == digest(found, credentials.KINDS)
        assert row.n_assign + row.n_access + row.n_hex == len(found)


def test_random_strings_are_reported_and_allowed_ones_are_not(spark, documents):
    texts = ["key q7Rz0KpX2vLm9TbYc4Wd end", "id 123e4567-e89b-12d3-a456-426614174000", "zzzzzzzzzzzzzzzzzzzzzzzz1", "example-q7Rz0KpX2vLm9TbYc4Wd"]
    found = {r.doc_id: r.spans for r in credentials.secret_report(documents(texts)).collect()}
    assert found == {0: "entropy:4:24", 1: "", 2: "", 3: ""}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def test_known_personal_data_equals_plain_patterns(spark, documents):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice(FORMS) for _ in range(40)) for _ in range(400)]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [(re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
             (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 8 <= len(digits(m)) <= 15)]
    for row in pii.personal_data_report(documents(texts)).collect():
        text = texts[row.doc_id] or ""
        found = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in p.finditer(text) if ok(m)]
        assert row.base_sha256 == digest(found, pii.KINDS)


def test_contexts_of_known_data_reveal_unseen_identifiers(spark, documents):
    texts = [f"please contact user{n}@mail.example today" for n in range(30)] + ["please contact KX-99812 today", "chapter KX-99813 today"]
    found = {r.doc_id: r.spans for r in pii.personal_data_report(documents(texts)).collect()}
    assert found[30] == "learned:15:23" and found[31] == ""
    masked = pii.masked(documents(texts))
    assert masked.columns == documents(texts).columns
    by_id = {r.doc_id: r.text for r in masked.collect()}
    assert by_id[0] == "please contact <email> today" and by_id[30] == "please contact <learned> today" and by_id[31] == texts[31]


def test_contexts_are_trusted_by_what_others_say_of_their_identifiers(spark, documents):
    def learned(texts):
        rows = pii.personal_data_report(documents(texts)).where("spans like '%learned%'").collect()
        return {texts[r.doc_id] for r in rows}

    mail, code = (lambda n: f"user{n}@mail.example"), (lambda n: f"KX-{10_000 + n}")  # both made up for the test
    half = [f"please contact {v(n)} today" for n in range(40) for v in (mail, code)]
    assert learned(half) == set()
    assert learned(half + [f"then write to {v(n)} again" for n in range(40) for v in (mail, code)]) == set()
    assert learned([f"please contact {mail(n)} today" for n in range(40)] + ["we contact KX-10000 often"]) == set()
    clear = [f"please contact {mail(n)} today" for n in range(200)] + [f"please contact {code(n)} today" for n in range(24)]
    other = [f"then write to {mail(n)} again" for n in range(10)]
    helped = [f"then write to {code(n)} again" for n in range(25)]
    assert learned(clear + other + helped) == {*clear[200:], *helped}


def test_repeated_passages_equal_plain_windows(spark, documents):
    rng = random.Random(5)
    word = lambda: f"w{rng.randint(0, 3000)}"
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 74, 120)]
    texts = ODD + [rng.choice([" ", "\n"]).join(w for _ in range(4) for w in (rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randint(0, 80))]))
                   for _ in range(200)] + ["ha " * 120, "ha " * 70]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first: dict[tuple[str, ...], int] = {}
    for n, own in enumerate(words):
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k:k + 50]), n)
    for row in substrings.without_repeats(documents(texts)).collect():
        own = words[row.doc_id]
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < row.doc_id for j in range(k, k + 50)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept == " ".join(w for j, w in enumerate(own) if j not in gone)


def test_licences_are_known_by_any_spelling(spark, documents):
    mit = next(text for name, text in licences.KNOWN if name == "MIT")
    texts = [f"Copyright (c) 2020 Somebody\n\n{mit.upper()}", mit.replace("sublicense", "sub" + "licence").replace(",", " ,"), mit + " And more.",
             "Prose.\nreleased under the MIT LICENCE\nLicensed under the Apache License, version 2.0", None, ""]
    found = {r.doc_id: (r.licence, r.notices) for r in licences.licences(documents(texts), licences.known_licences(spark)).collect()}
    assert found == {0: ("MIT", []), 1: ("MIT", []), 2: (None, []), 3: (None, ["Apache-2.0", "MIT"]), 4: (None, []), 5: (None, [])}


def test_standard_licence_files_are_known_in_any_wrapping(spark, documents):
    mit = next(text for name, text in licences.KNOWN if name == "MIT")
    files = [("MIT", f"MIT License\n\nCopyright (c) 2020 Somebody\n\n{mit}"), ("MIT", f"The MIT License (MIT)\n=====\n\nCopyright The Some Authors\n\n{mit}"),
             *licences.standard_texts()]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= {name for name, _ in files}
    cases = list(files)
    for name, text in files:
        paragraphs = [" ".join(p.split()) for p in re.split(r"\n\s*\n", text)]
        for width in (30, 72, 100_000):
            cases.append((name, "\n\n".join(textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False) for p in paragraphs)))
        cases.append((name, " ".join(paragraphs)))
    cases.append(("MIT", mit.replace("\n", " ").replace("COPYRIGHT HOLDERS BE", "\nCOPYRIGHT HOLDERS BE")))
    cases.append(("Apache-2.0", dict(files)["Apache-2.0"].split("APPENDIX")[0]))
    cases.append((None, dict(files)["GPL-3.0"].replace("copyleft license", "licence of another kind")))
    found = {r.doc_id: r.licence for r in licences.licences(documents([text for _, text in cases]), licences.known_licences(spark)).collect()}
    assert [found[n] for n in range(len(cases))] == [name for name, _ in cases]


@pytest.mark.parametrize("run", [simhash.near_duplicate_groups, credentials.secret_report, pii.personal_data_report, pii.masked, substrings.without_repeats])
def test_empty_tables_give_empty_results(spark, documents, run):
    assert run(documents([None]).where("doc_id < 0")).count() == 0


def test_rows_without_an_id_keep_their_place(spark, documents):
    rows = documents(["one two three " * 30, None]).withColumn("doc_id", F.lit(None).cast("long"))
    for run in (simhash.near_duplicate_groups, credentials.secret_report, pii.personal_data_report, substrings.without_repeats):
        assert run(rows).count() == 2
