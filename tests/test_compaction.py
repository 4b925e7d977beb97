"""Merged files hold their source files whole, at the positions returned."""

from __future__ import annotations

import datetime
import gzip
import json

from thermolake.plans.compaction import compact_staged_files


def test_sources_are_found_in_the_merged_files(spark, tmp_path):
    # Made-up texts; one is empty, one longer than a merged file, one not gzip.
    days = [datetime.date(2026, 1, 1), datetime.date(2026, 1, 2)]
    texts = {f"in/{k:02}.gz": (days[k // 8], f"<{k}é>" * (k % 5)) for k in range(12)}
    texts["in/long.gz"] = (days[1], "x" * 100)
    texts["in/z.gz"] = (days[1], "end")
    for path, (_, text) in texts.items():
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(gzip.compress(text.encode()))
    (tmp_path / "in/broken.gz").write_bytes(b"no gzip data")
    rows = [(path, day, k) for k, (path, (day, _)) in enumerate(texts.items())] + [("in/broken.gz", days[0], 1), ("in/missing.gz", days[0], 1)]
    files = spark.createDataFrame(rows, "file string, day date, records long")
    found = compact_staged_files(spark, files, str(tmp_path), str(tmp_path / "out"), size=20).collect()

    assert sorted((r.file, r.day, r.records) for r in found) == sorted(rows[:-2])
    before = dict.fromkeys(days, 0)
    names = set()
    for r in sorted(found, key=lambda r: r.file):
        text = texts[r.file][1].encode()
        assert (r.part, r.bytes) == (before[r.day] // 20, len(text))
        name = f"merged/{r.day:%Y/%m/%d}/part-{r.part:09}.gz"
        assert gzip.decompress((tmp_path / "out" / name).read_bytes())[r.position : r.position + r.bytes] == text
        names.add(name)
        before[r.day] += len(text)
    written = {str(p.relative_to(tmp_path / "out")): len(gzip.decompress(p.read_bytes())) for p in (tmp_path / "out").rglob("*.gz")}
    assert set(written) == names and sum(written.values()) == sum(before.values())
    manifests = [json.loads(p.read_text()) for p in (tmp_path / "out").rglob("*.json")]
    assert len(manifests) == 2
    assert sorted(e["url"].split("bucket/")[1] for m in manifests for e in m["entries"]) == sorted(names)
