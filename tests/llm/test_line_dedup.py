import random

from rows import ODD_TEXTS, documents, words

from thermolake.llm.line_dedup import EDIT_WORDS, dedup_lines, with_lines_deduplicated


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_dedup(texts):
    earlier, out = [], []
    for text in texts:
        left = []
        for line in (text or "").split("\n"):
            found = line.split()
            near = len(found) >= EDIT_WORDS
            copy = any(found == other or near and len(other) >= EDIT_WORDS and one_edit(found, other) for other in earlier)
            if found:
                earlier.append(found)
            if not copy:
                left.append(line)
        out.append(text if text is None else "\n".join(left))
    return out


def test_agrees_with_comparing_all_lines(spark):
    rng = random.Random(13)
    pool = [words(rng, n, 40) for n in (3, 5, 9, 10, 11, 12, 13, 25) for _ in range(4)]
    texts = list(ODD_TEXTS[:6])
    for _ in range(50):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(line))
                line[at : at + rng.randrange(2)] = rng.choice([[], ["new"], [line[at]]])
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    docs = documents(spark, texts, {"line": "1", "first": "2", "lines": "'l'", "dropped": "0"})
    found = with_lines_deduplicated(docs)
    assert found.columns == docs.columns
    got = {r.doc_id: r.text for r in found.collect()}
    assert [got[k] for k in range(len(texts))] == plain_dedup(texts)


def test_short_lines_and_lines_without_blanks_are_found_again(spark):
    lines = ["All rights reserved.", "Home", "这一行没有空格但是已经出现过了", "บรรทัดนี้ไม่มีช่องว่าง"]
    docs = documents(spark, ["\n".join([*lines, "", "first"]), "\n".join(["second", "", *lines, ""])])
    assert {r.doc_id: (r.text, r.dropped) for r in dedup_lines(docs).select("row.doc_id", "text", "dropped").collect()} == {
        0: ("\n".join([*lines, "", "first"]), 0),
        1: ("second\n\n", 4),
    }


def test_odd_rows(spark):
    line = "a line that is long enough to be found again"
    docs = documents(spark, [(1, line), (1, line), (None, line + "\nshort"), (None, None)])
    assert sorted((r.text or "-", r.dropped) for r in dedup_lines(docs).collect()) == [("-", 0), (line, 0), (line, 0), ("short", 1)]
    assert dedup_lines(docs.limit(0)).count() == 0
    long = documents(spark, ["w " * 30_000 + "\n" + line, *ODD_TEXTS])
    assert dedup_lines(long).count() == 1 + len(ODD_TEXTS)
