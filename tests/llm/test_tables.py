"""Operators on vectors, pages and sources, on small made-up rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import nearest_neighbours as near
from marquee.llm import warc
from marquee.llm.licenses import license_texts, licenses
from marquee.llm.mixing import mix_sources, source_targets
from marquee.llm.quality_rules import quality_scores
from marquee.workspace import new_folder


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=5).round(1).tolist() for i in range(60)} | {i: [1.0, 0.0, 0.0, 0.0, 2.0] for i in range(60, 90)}
    odd = {90: None, 91: [0.0] * 5, 92: [1.0, None, 0.0, 0.0, 0.0], 93: [float("nan")] * 5, 94: [float("inf")] * 5, 95: [], 100: [3.0]}
    rows = spark.createDataFrame([(i, v, "x") for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, id string")
    got = {}
    for r in near.nearest_neighbours(rows, F.col("vec_id") % 5 == 0, k=7).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    exact = {i: np.array(v, dtype=np.float32).astype(float) for i, v in vectors.items()}
    assert set(got) == {i for i in vectors if i % 5 == 0}
    for query, found in got.items():
        want = sorted((-(exact[query] * v).sum(), i) for i, v in exact.items() if i != query)[:7]
        assert [found[k][0] for k in range(1, 8)] == [i for _, i in want]
    assert near.nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_tile_bound_keeps_the_best():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(20, 1500)), rng.normal(size=(300, 1500))
    for row, best in enumerate(near.tile(np.arange(20), a, np.arange(100, 400), b, 5)):
        assert [i - 100 for _, i in best] == np.argsort(-(b @ a[row]), kind="stable")[:5].tolist()


def test_archives_round_trip(spark):
    same = "<p>é</p>" * 20
    pages = {5: same, 3: same, 9: same, 1: "short", 2: "short", 4: None, 6: "x" * 300_000, 7: ""}
    rows = spark.createDataFrame([(i, f"http://a.b/ü {i}\r\n" if i != 7 else None, t, 1) for i, t in pages.items()] + [(None, None, same, 1)],
                                 "page_id long, url string, html string, digest int")
    archives = warc.write_archives(rows.repartition(3), new_folder(spark, "t-warc"))
    got = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(pages) + 1
    for page, text in pages.items():
        body, r = (text or "").encode(), got[f"urn:page:{page}"]
        first = "urn:page:3" if page in (5, 9) else None
        assert (r.record_type, r.refers_to) == ("revisit" if first else "response", first)
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert r.payload is None if first else bytes(r.payload) == body
    assert warc.archive_round_trip(spark, rows.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    good = warc.record("urn:page:1", "http://a", b"text", hashlib.sha256(b"text").hexdigest(), None, "2026-01-01T00:00:00Z")
    wrong = warc.record("urn:page:1", "http://a", b"text", hashlib.sha256(b"other").hexdigest(), None, "2026-01-01T00:00:00Z")
    import io
    assert len([warc.read_record(m, True) for m in warc.members(io.BytesIO(good + good))]) == 2
    for archive in (good[:-9], wrong):
        with pytest.raises(ValueError):
            [warc.read_record(m, True) for m in warc.members(io.BytesIO(archive))]


def test_targets_fill_by_weight_up_to_the_limit(spark):
    rows = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 400), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    # 2,250 words by 3, 1, 2: a stops at 200 and c at 800, the rest goes to b.
    assert got == {"a": 200.0, "b": pytest.approx(1250.0), "c": 800.0, None: 0.0}


def test_mix_meets_targets_whatever_the_order(spark):
    rng = np.random.default_rng(3)
    rows = spark.createDataFrame(
        [(i, "w " * int(n), "abc"[i % 3] if i % 50 else None, 1) for i, n in enumerate(rng.integers(0, 60, 900))]
        + [(7, "w w", "b", 1)] * 3 + [(None, None, "a", 1)], "doc_id long, text string, source string, part int")
    got = mix_sources(rows).collect()
    assert len(got) == 904 and all(0 <= r.copies <= 2 and r.taken == r.copies * r.size for r in got)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(130, 0.03 * own[0].target)
    key = lambda r: tuple(map(str, r))
    assert sorted(mix_sources(rows.repartition(5)).collect(), key=key) == sorted(got, key=key)
    assert mix_sources(rows.limit(0)).count() == 0


def test_quality_rules_tell_held_out_texts(spark):
    rng = np.random.default_rng(4)
    good = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(40)) + "."
    texts = [(i, good().upper() + "!!" if i % 4 == 0 else good(), i) for i in range(200)] + [(200, None, 1), (201, "", 1)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, words int")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_scores(rows, labels, F.col("doc_id") < 120).collect()}
    assert len(got) == 202 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.7) == (i % 4 != 0) for i in range(120, 200))
    assert {r.score for r in quality_scores(rows, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_licenses_stated_and_inherited(spark):
    mit, gpl = "Released under the MIT License.", "this work is licensed under the GNU general public license, version 3"
    pages = [(1, "http://h/a/LICENSE", mit), (2, "http://h/a/b/x.html?q=1", "<p>text</p>"), (3, "http://h/a/b/COPYING.txt", f"<p>{gpl}</p>"),
             (4, "http://h/a/b/c/y", None), (5, "http://h/z", "the license of a fishing boat was lost at sea last year"),
             (6, "http://h/a/own", f"words\n{gpl}\nwords"), (7, None, ""), (8, "http://h/a/c/d", "")]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, license string")
    got = {r.page_id: (r.license, r.basis, r.license_path) for r in licenses(rows).collect()}
    assert got == {1: ("MIT", "stated", None), 2: ("GPL-3.0", "inherited", "h/a/b"), 3: ("GPL-3.0", "stated", None),
                   4: ("GPL-3.0", "inherited", "h/a/b"), 5: (None, None, None), 6: ("GPL-3.0", "stated", None),
                   7: (None, None, None), 8: ("MIT", "inherited", "h/a")}
    assert licenses(rows.limit(0)).count() == 0


def test_licenses_in_other_wordings(spark):
    # made-up notices around the names of real licences
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General "
           "Public License as published by\nthe Free Software Foundation, either version {} of the License, or\nany later version.")
    texts = license_texts()
    want = [
        ("All content on this page is licensed under CC BY 4.0 unless otherwise noted.", "CC-BY-4.0"),
        ("Copyright (c) 2020 Jane Doe. Released under the MIT License.", "MIT"),
        ("GNU GENERAL PUBLIC LICENSE", "GPL"), ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991", "GPL-2.0"),
        (gpl.format("", 3), "GPL-3.0"), (gpl.format("Affero ", 3), "AGPL-3.0"), (gpl.format("Lesser ", 2.1), "LGPL-2.1"),
        ("You may use it under version 2 of the GNU General Public License.", "GPL-2.0"),
        ("# SPDX-License-Identifier: LGPL-3.0-or-later", "LGPL-3.0"), ("SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
        ("<p>Text is available under the <a href='x'>Creative Commons Attribution-ShareAlike 4.0</a> licence", "CC-BY-SA-4.0"),
        ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file', "Apache-2.0"),
        ("This book compares the GNU project with others, and MIT with Stanford.", None),
        ("She worked under the terms of a fishing license.", None),
        ("This library is not licensed under the GPL.", None), ("We never release code under the MIT License.", None),
        ("Made available under the Eclipse Public License v2.0", "EPL-2.0"), ("Licensed under the EUPL-1.2-or-later", "EUPL-1.2"),
        ("subject to the Common Development and Distribution License (CDDL), Version 1.0", "CDDL-1.0"), ("License: WTFPL", "WTFPL"),
        ("Das Programm läuft mit jeder Version. Driver's license required.", None), ("You may not copy it. Licensed under the MIT license.", "MIT"),
        *((f"Copyright (c) 2021 Jane Doe\n\n{text}", name) for name, text in texts.items()),
    ]
    rows = spark.createDataFrame([(i, f"h/{i}/x", text) for i, (text, _) in enumerate(want)], "page_id long, url string, html string")
    got = {r.page_id: r.license for r in licenses(rows).collect()}
    assert [(text[:90], got[i]) for i, (text, _) in enumerate(want)] == [(text[:90], name) for text, name in want]


def test_several_licenses_at_once(spark):
    texts = ["SPDX-License-Identifier: MIT OR Apache-2.0", "Dual licensed under the BSD license and the GPLv2.",
             "<p>Code: MIT License</p><p>Text: CC BY-SA 4.0</p>", "GNU General Public License. You may use version 3 of the GNU General Public License."]
    rows = spark.createDataFrame([(i, f"h/{i}/x", text) for i, text in enumerate(texts)], "page_id long, url string, html string")
    got = [{r.license, *r.others} for r in licenses(rows).orderBy("page_id").collect()]
    assert got == [{"MIT", "Apache-2.0"}, {"BSD", "GPL-2.0"}, {"MIT", "CC-BY-SA-4.0"}, {"GPL-3.0"}]


def test_license_scan_takes_linear_time(spark):
    # made-up comparisons that look like tags never closed
    rows = spark.createDataFrame([(1, "h/x", "a < b " * 60_000 + "MIT License"), (2, "h/y", "license " * 50_000), (3, "h/z", "<p" * 100_000 + " license")],
                                 "page_id long, url string, html string")
    start = time.time()
    assert {r.page_id: r.license for r in licenses(rows).collect()} == {1: "MIT", 2: None, 3: None}
    assert time.time() - start < 60


def test_licenses_inherited_from_files_of_any_usual_name(spark):
    names = ["LICENSE-MIT", "LICENSE-2.0.txt", "licence.en.html", "COPYING.LESSER", "NOTICE_1", "LICENSES/MIT.txt", "UNLICENSE", "index.html"]
    mit = "Released under the MIT License."
    pages = [(10 * i, f"h/{i}/{name}", mit) for i, name in enumerate(names)]
    pages += [(10 * i + 1, f"h/{i}/src/x.py", "") for i in range(len(names))]
    pages += [(1001, "h/other/about.html", mit), (1002, "h/other/x.py", "")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.license, r.license_path) for r in licenses(rows).collect() if r.basis != "stated"}
    assert got == {10 * i + 1: ("MIT", f"h/{i}") for i in range(len(names))} | {1002: (None, None)}
