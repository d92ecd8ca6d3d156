"""Licence notices, benchmark questions, personal data and similar texts on small made-up rows."""

import itertools
import random
import re
import time

from tripflow.llm.decontamination import drop_contaminated, find_questions
from tripflow.llm.jaccard_join import keep_one_of_each, similar_documents
from tripflow.llm.license_scan import NOTICES, align, find_notices, longest_increasing
from tripflow.llm.private_data import is_valid, mask_private_data, passes_luhn, private_spans, spans_by_form, values_in_context

DOCS = "doc_id long, text string"


def test_longest_increasing_equals_brute_force():
    rng = random.Random(1)
    for _ in range(50):
        values = rng.sample(range(12), 8)
        found = [values[i] for i in longest_increasing(values)]
        best = max(len(pick) for n in range(9) for pick in itertools.combinations(values, n) if list(pick) == sorted(pick))
        assert found == sorted(found) and len(found) == best


def test_alignment_skips_inserted_words():
    assert align("x a b new c d y".split(), "a b c d".split()) == [(1, 0), (2, 1), (4, 2), (5, 3)]


def test_notices_are_found_where_they_are(spark):
    reworded = NOTICES["MIT grant"].replace("free of charge", "at no cost").replace("(the \"Software\")", "")
    rows = [(1, "Intro.\n" + NOTICES["Apache-2.0 short"] + " And " + NOTICES["GPL-3.0 short"]), (2, "Note: " + reworded + " end"),
            (3, "a licensed work under the sun"), (4, None), (5, "")]
    found = sorted((r.doc_id, r.notice, r.first_word) for r in find_notices(spark.createDataFrame(rows, DOCS)).collect())
    assert found == [(1, "Apache-2.0 short", 1), (1, "GPL-3.0 short", 9), (2, "MIT grant", 1)]


def test_licences_with_similar_notices_are_told_apart(spark):
    texts = {
        "Released under the BSD License.": "BSD", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "Licensed under the MIT License. The License is short.": "MIT", "Released under the ISC License.": "ISC",
        "Released under the Mozilla Public License 2.0.": "MPL-2.0", "Licensed under the GNU GPL v3.": "GPL-3.0",
        "Released under the Example License.": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r.doc_id: r.notice.split()[0] for r in find_notices(docs).collect()}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())


def test_short_and_denied_notices(spark):
    texts = {
        "// SPDX-License-Identifier: MIT": "MIT", "License: MIT": "MIT", "This project uses the MIT License.": "MIT", "Licensed under GPL-3.0.": "GPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "GPL-3.0", "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "Not licensed under the MIT License.": None, "This is not under GPL-3.0, sorry": None, "Er kam mit dem Zug.": None,
        "It is not ready. Released under the MIT License.": "MIT", "the New BSD License applies": "BSD-3-Clause",
    }
    found = {r.doc_id: r.notice.split()[0] for r in find_notices(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())
    assert find_notices(spark.createDataFrame([], DOCS)).count() == 0


def test_questions_with_other_values_are_found(spark):
    asked = "Alice Smith has 12 apples and gives 5 apples to Bob at noon, then buys 12 more. How many kg does Alice carry home?"
    other = "Now: Carol Jones has 31 apples and gives 7 apples to Dan at noon, then buys 31 more. How many miles does Carol carry home? ok"
    rows = [(1, other), (2, other.replace("buys 31", "buys 99")), (3, None), (4, ""), (5, "a b c"), (6, "nothing of it here")]
    docs = spark.createDataFrame(rows, DOCS)
    questions = spark.createDataFrame([(7, asked), (8, None), (9, "a b c")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_questions(docs, questions).collect()} == {(1, 7), (5, 9)}
    assert {r.doc_id for r in drop_contaminated(docs, questions).collect()} == {2, 3, 4, 6}
    assert find_questions(docs, questions.limit(0)).count() == 0 == find_questions(docs.limit(0), questions).count()


def test_questions_with_words_more_or_less_are_found(spark):
    plain = [f"{a}{b}" for a in ("ka", "to", "mi", "ra", "su") for b in ("lo", "ne", "pi", "du", "ba", "fe", "gi", "hu")]
    named = [*plain[:19], "Alice", "Smith", *plain[19:38]]
    often = [word for at in range(0, 40, 5) for word in ("Alice", "Smith", *plain[at : at + 5])]
    copies = [[*plain[:20], "inserted", *plain[20:]], [*named[:19], "Bob", *named[21:]], " ".join(often).replace("Alice Smith", "Bob").split(),
              [*plain[:20], *plain[30:]][:20]]
    docs = spark.createDataFrame([(i, "so " + " ".join(copy)) for i, copy in enumerate(copies)], DOCS)
    questions = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate((plain, named, often))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.covered for r in find_questions(docs, questions).collect()}
    assert {(0, 0), (1, 1), (2, 2)} <= set(found) and not any(doc_id == 3 for doc_id, _ in found)
    assert found[0, 0] == 1


def test_personal_data_by_form_and_context(spark):
    # Made-up credentials and numbers
    rows = [(i, f"use token = \"{i}abcdef0123456789\" now") for i in range(5)]
    rows += [(10, "see token = \"pin77\" or a.b@c.example.org, 10.0.0.1, 300.1.1.1"), (11, "pay 4111 1111 1111 1111 or +1 (555) 010-9999"),
             (12, None), (13, ""), (14, "time: 12"), (15, "é 1.2.3.4")]
    docs = spark.createDataFrame([(*row, None) for row in rows], DOCS + ", n_chars long")
    found = {r.doc_id: r.spans for r in private_spans(docs).collect()}
    assert found[10] == "email:23:40,ip:42:50,secret:13:18" and found[12] == found[13] == found[14] == ""
    assert found[11] == "card:4:23,phone:27:44" and found[15] == "ip:2:9" and found[0] == "secret:13:30"
    masked = {r.doc_id: r for r in mask_private_data(docs).collect()}
    assert masked[10].text == "see token = \"<SECRET>\" or <EMAIL>, <IP>, 300.1.1.1" and masked[12].text is None
    assert masked[15].n_chars == len("é <IP>")
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_values_without_digits_are_found_in_trusted_contexts(spark):
    # Made-up credentials
    rows = [(i, f"password = \"{i}abcdef0123456789\"") for i in range(5)] + [(10, "password = \"correcthorse\""), (11, "colour = \"green\"")]
    found = {r.doc_id: r.spans for r in private_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[10] == "secret:12:24" and found[11] == ""


def test_values_are_found_by_the_words_before_them(spark):
    # Made-up identifiers: some are known by a label, which teaches the words that lead up to others
    rows = [(i, f"member card AB{i}CDEF{i}0123456 of the year") for i in range(8)] + [(20, "his member card X-77 was lost in 2024"), (21, "of the 12")]
    rows += [(30 + i, f"see of the AB{i}CDEF{i}9876543 and of the year of the sea of the land of the sky of the day") for i in range(5)]
    found = {r.doc_id: r.spans for r in private_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[20] == "secret:16:20" and found[21] == ""


def test_forms_equal_plain_patterns_and_take_linear_time():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice("aB1234@@..-_+ (") for _ in range(rng.randrange(40)))
        found = [(kind, *match.span()) for kind, form in plain.items() for match in re.finditer(form, text) if kind == "email" or is_valid(kind, match[0])]
        assert spans_by_form(text) == found
    started = time.monotonic()
    for text in ("1" * 300_000, "a" * 300_000 + " @", "1.1.1." + "0" * 300_000 + "1", "@" * 300_000, "a1 " * 100_000):
        values_in_context(text, spans_by_form(text))
    assert time.monotonic() - started < 20  # hours, if time grew with the square


def test_masking_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(1, "at 10.0.0.1", "a", "b", 5), (1, "at 10.0.0.1", "a", "b", 5), (2, None, None, None, None)],
                                 "doc_id long, text string, spans string, text_key string, n_chars int")
    assert sorted(map(tuple, mask_private_data(docs).collect()), key=repr) == [(1, "at <IP>", "a", "b", 7)] * 2 + [(2, None, None, None, None)]
    assert mask_private_data(docs.limit(0)).count() == 0


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10**6)}"
    rows = []
    for base in range(8):
        words = [word() for _ in range(80)]
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(80)] = word()
            rows.append((len(rows), " ".join(changed)))
    rows += [(900, None), (901, " "), (902, "two words"), (903, "two words"), (903, "two words"), (904, rows[0][1])]
    sets = [{tuple(text.split()[i : i + 5]) for i in range(max(len(text.split()) - 4, 1))} if (text or "").split() else set() for _, text in rows]
    near = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(near(a, b) for b in sets) - bool(a) for a in sets]
    classes = [doc_id for doc_id, _ in rows]
    for _ in rows:
        classes = [min([classes[i]] + [classes[k] for k in range(len(rows)) if near(sets[i], sets[k])]) for i in range(len(rows))]
    docs = spark.createDataFrame(rows, DOCS)
    # Small blocks, so that groups are compared across several
    for block in (3, 1000):
        found = sorted((r.doc_id, r.class_id, r.n_links) for r in similar_documents(docs, block=block).collect())
        assert found == sorted(zip((doc_id for doc_id, _ in rows), classes, links))
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == set(classes)
    assert similar_documents(docs.limit(0)).count() == 0
