import random

from rows import ODD_TEXTS, documents, words

from thermolake.llm.license_scan import NOTICES, UNKNOWN, find_licenses, fit, train


def test_notices_are_found_anywhere_in_a_text_and_other_texts_are_left_alone(spark):
    rng = random.Random(2)
    model = fit([" ".join(words(rng, 20)) for _ in range(500)])
    named = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    texts = [" ".join([*words(rng, rng.randrange(90)), notice + ".", *words(rng, rng.randrange(90))]) for _, notice in named]
    plain = [" ".join(words(rng, rng.randrange(1, 200))) for _ in range(200)]
    other = ["Licensed under the Made-Up Harbour License"]
    got = {r.doc_id: r.licenses for r in find_licenses(documents(spark, texts + other + plain), model).collect()}
    right = sum(got[k] == [family] for k, (family, _) in enumerate(named))
    assert right >= 0.9 * len(named), [(named[k], got[k]) for k in range(len(named)) if got[k] != [named[k][0]]]
    assert got[len(named)] == [UNKNOWN]
    assert sum(bool(got[k]) for k in range(len(named) + 1, len(got))) <= 2


def test_every_licence_of_a_text_is_named(spark):
    rng = random.Random(3)
    model = fit([" ".join(words(rng, 20)) for _ in range(500)])
    mit, other = "Released under the MIT License.", "Licensed under the Made-Up Harbour License"
    apache = "Licensed under the Apache License, Version 2.0"
    header = (
        f'{apache} (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the '
        "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
        "express or implied. See the License for the specific language governing permissions and limitations under the License."
    )
    cases = [
        (f"{mit} {apache}", ["apache", "mit"]),
        (" ".join([mit, *words(rng, 90), other]), ["mit", UNKNOWN]),
        ("Licensed under CC BY-SA 4.0", ["cc-by-sa"]),
        ("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0", ["cc-by", "cc-by-sa"]),
        (header, ["apache"]),
    ]
    got = {r.doc_id: r.licenses for r in find_licenses(documents(spark, [text for text, _ in cases]), model).collect()}
    assert [got[k] for k in range(len(cases))] == [right for _, right in cases]


def test_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, (None, "Released under the MIT License.")], {"line": "1", "licenses": "'x'"})
    rows = find_licenses(docs, train(docs)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert [r.licenses for r in rows if r.licenses] == [["mit"]]
    assert find_licenses(docs.limit(0), train(docs.limit(0))).count() == 0
