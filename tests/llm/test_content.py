"""Languages by held-out accuracy; licences, personal data and neighbours against brute force."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from phaselens.llm import runs, vector_search
from phaselens.llm.language_id import fit_language_model, held_out_predictions, predict_languages
from phaselens.llm.license_scan import scan_licenses
from phaselens.llm.personal_data import base_spans, personal_spans, redact, redact_personal_data
from phaselens.llm.vector_search import nearest_by_inner_product, scanned_neighbours
from tests.conftest import sf_dir


def test_held_out_accuracy(spark):
    docs = runs.documents(spark, sf_dir())
    judged = runs.document_languages(spark, sf_dir()).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(judged) > 150 and (judged.lang == judged.lang_pred).mean() > 0.97
    assert judged.score.between(0, 1).all()


def test_languages_of_odd_texts(spark, no_docs, odd_docs):
    docs = spark.createDataFrame([(1, "the other thing", "en"), (2, "der nicht einzig", "de"), (3, None, "en"), (4, "12 !!", "de"), (5, "the thing", None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in predict_languages(docs, fit_language_model(docs)).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "en"] and got[3].score == 0
    unlabelled = held_out_predictions(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}
    assert held_out_predictions(no_docs).count() == 0


def test_licenses(spark, no_docs):
    docs = spark.createDataFrame([
        (1, "Some prose.***\nReleased under the MIT License."), (2, "LICENSED UNDER the Apache License, Version 2.0. All rights reserved."),
        (3, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met: more"),
        (4, None), (5, ""), (6, "We talked about the MIT License."), (7, "This work is licensed under the GNU General Public License, version 3.")],
        "doc_id long, text string")
    got = {r.doc_id: (r.licenses, r.sentence_ids) for r in scan_licenses(docs).collect()}
    assert got == {1: (["MIT"], ["mit-notice"]), 2: (["Apache-2.0"], ["apache-2-notice", "all-rights-reserved"]),
                   3: ([], ["bsd-grant"]), 4: ([], []), 5: ([], []), 6: ([], []), 7: (["GPL-3.0"], ["gpl-3-notice"])}
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
        the documentation and/or other materials provided with the distribution.\n"""
    endorsement = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission."""
    gnu = """This {0} is free software{1} you can redistribute it and/or modify
        it under the terms of the GNU {2}General Public License as published by
        the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."""
    texts = {bsd: ["BSD-2-Clause"], bsd + endorsement: ["BSD-3-Clause"], gnu.format("program", ";", "", ";", 2): ["GPL-2.0"],
             gnu.format("program", ":", "", ",", 3): ["GPL-3.0"], gnu.format("library", ";", "Lesser ", ";", "2.1"): ["LGPL-2.1"]}
    known = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in scan_licenses(known).orderBy("doc_id").collect()] == list(texts.values())
    assert scan_licenses(no_docs).count() == 0
    assert "Python" not in scan_licenses(docs)._jdf.queryExecution().toString()


def test_licenses_on_lines_and_in_wrapped_sentences(spark):
    text = """Licensed under CC BY-NC 4.0
        Page 1 of 2

        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""
    got = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.licenses == ["ISC", "CC-BY-NC-4.0"] and got.sentence_ids == ["cc-by-nc-4-notice", "isc-grant"]


def test_licenses_with_variable_parts(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
        the documentation and/or other materials provided with the distribution.
        3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission."""
    texts = {bsd: ["BSD-3-Clause"], "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
             "# SPDX-License-Identifier: (MIT OR Apache-2.0)\nimport os": ["MIT", "Apache-2.0"], "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
             "  Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n  TERMS AND CONDITIONS": ["Apache-2.0"],
             "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0"],
             "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\nCopyright (C) 1989": ["GPL-2.0"],
             "This project is not licensed under the MIT License.": [], "Released under CC BY-SA 3.0.": ["CC-BY-SA-3.0"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_licenses_with_usual_headers(spark):
    """Openings of the full texts, with a made-up holder."""
    header = "Copyright (c) 2020, Example Inc.\nAll rights reserved.\n\n"
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        * Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
        the documentation and/or other materials provided with the distribution.
        * Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
        "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
    boost = """Boost Software License - Version 1.0 - August 17th, 2003\n
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"""
    zlib = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages
        arising from the use of this software.\n
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute
        it freely, subject to the following restrictions:"""
    texts = {header + bsd: ["BSD-3-Clause"], f"MIT License\n\n{header}{mit}": ["MIT"], header + boost: ["BSL-1.0"], "zlib License\n\n" + header + zlib: ["Zlib"],
             header + "Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM": ["EPL-2.0"], header + "Some prose.": ["Proprietary"],
             header + "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.": ["Apache-2.0"],
             "License: MIT\nAuthor: nobody": ["MIT"], "// SPDX-License-Identifier: BSL-1.0\n": ["BSL-1.0"], "/* SPDX-License-Identifier: EPL-2.0 */": ["EPL-2.0"],
             "# SPDX-License-Identifier: (OFL-1.1 OR MIT) AND GPL-2.0-only WITH Classpath-exception-2.0\nx": ["MIT", "GPL-2.0", "OFL-1.1"],
             "SPDX-License-Identifier: see the file": [], "The license: it is long. " * 3000 + "\n\nReleased under the MIT License.": ["MIT"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())


def _plain_spans(text):
    """The same forms as one search each, without the shortcuts of the library."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    forms = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (form, check) in forms.items() for m in re.finditer(form, text) if check(m)]


def test_base_spans_equal_plain_searches(odd_texts):
    draw = np.random.default_rng(4)
    signs = [*"aé@.+- ()0123456789", "a@b.c", "10.2.3.4", "4111111111111111", "+1 555 010 99", "@@", ".."]
    made_up = ["".join(draw.choice(signs, draw.integers(1, 25))) for _ in range(20000)]
    for text in [*made_up, *filter(None, odd_texts)]:
        assert base_spans(text) == _plain_spans(text)


def test_contexts_find_unseen_identifiers(spark, no_docs):
    """Cards made up for the test seed the context "card number"; an unchecked number after it is found."""
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "5105105105105100", "6011000990139424", "3530111333300000", "4000056655665556"]
    seeds = [(i, f"Our card number: {c} was used") for i, c in enumerate(cards)]
    docs = spark.createDataFrame([*seeds, (50, "Our card number: AB-1234567 was used, build version 2024-1000"), (51, None), (52, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_spans(docs).collect()}
    assert got[50].learned == "other:17:27" and got[50].base == "" and got[51].base == got[52].base == ""
    assert {r.doc_id: r.text for r in redact_personal_data(docs).collect()}[50] == "Our card number: [OTHER] was used, build version 2024-1000"
    assert personal_spans(no_docs).count() == 0 and redact_personal_data(no_docs).count() == 0


def test_contexts_are_trusted_through_other_contexts(spark):
    """Made up for the test: phone numbers lead to member codes, those to badge codes, those to a locker code."""
    phones, members, badges = [f"+1 555 010 {1000 + i}" for i in range(80)], [f"MB-{10000 + i}" for i in range(20)], [f"BD-{10000 + i}" for i in range(5)]
    said = {"contact number": phones + members, "member code": members + badges, "locker code": badges + ["LK-12345"], "build version": ["BV-10000", badges[0]]}
    texts = [f"Our {context}: {x}" for context, values in said.items() for x in values]
    got = {texts[r.doc_id]: r.learned for r in personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got["Our member code: BD-10000"] and got["Our locker code: LK-12345"] and not got["Our build version: BV-10000"]


def test_each_row_is_redacted_with_its_own_spans(spark):
    """Phone numbers and member codes are made up for the test; rows share an id or have none."""
    seeds = [(i, f"Our contact number: +1 555 010 {1000 + i}") for i in range(8)]
    rows = [(50, "Our contact number: AB-1234567"), (50, "Nothing personal stands in this text"), (None, "Our contact number: AB-1234567 again")]
    got = {r.text for r in redact_personal_data(spark.createDataFrame(seeds + rows, "doc_id long, text string")).collect()}
    assert got == {"Our contact number: [PHONE]", "Our contact number: [OTHER]", "Nothing personal stands in this text", "Our contact number: [OTHER] again"}


def test_redaction_leaves_no_span():
    text = "a@b.org and +1 (555) 010-9999, 10.0.0.1"  # made up for the test
    assert redact(text, "") == "[EMAIL] and [PHONE], [IP]" and redact(None, None) is None and redact("plain", None) == "plain"


@pytest.mark.parametrize("scale, small_blocks", [(False, False), (True, False), (True, True)])
def test_neighbours_recall_and_scores(spark, monkeypatch, scale, small_blocks):
    if small_blocks:  # so that lists, blocks and their visitors are split, and the sample is a part
        for name, size in {"SAMPLE_ROWS": 1000, "BLOCK_VECTORS": 64, "QUERY_BLOCK": 20}.items():
            monkeypatch.setattr(vector_search, name, size)
    draw = np.random.default_rng(6)
    x = draw.normal(size=(3000, 16)).astype(np.float32)
    x[:1000] = x[0] + draw.normal(size=(1000, 16)) * 0.01  # a third are nearly equal
    x[1000:1060] = x[1000]  # and some are equal
    x *= draw.uniform(0.5, 2, (3000, 1)).astype(np.float32) if scale else 1
    bad = [(9000, None), (9020, []), (9040, [0.0] * 16), (9060, [1.0] * 15 + [None]), (9080, [float("nan")] * 16), (9100, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + bad, "vec_id long, embedding array<float>").withColumn("score", F.lit("s")).repartition(4)
    got, from_sample = {}, set()
    for r in scanned_neighbours(table, 10, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        if not r.scanned:
            from_sample.add((r.query_id, r.vec_id))
    assert sorted(got) == list(range(0, 3000, 20))
    exact, found = x.astype(np.float64) @ x.astype(np.float64).T, 0
    for q, rows in got.items():
        assert len({v for v, _ in rows}) == 10 == len(rows) and np.allclose([s for _, s in rows], exact[q, [v for v, _ in rows]], rtol=1e-12)
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
        score = exact[q].copy()
        score[q] = -np.inf
        found += sum(exact[q, v] >= np.sort(score)[-10] - 1e-9 and (q, v) not in from_sample for v, _ in rows)
    assert found / (10 * len(got)) >= 0.9


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (20, [3.0, 0.0])], "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest_by_inner_product(table, 20, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 20, 3.0), (0, 2, 1, 1.0), (20, 1, 0, 3.0), (20, 2, 1, 3.0)]
    assert nearest_by_inner_product(table.where("false"), 20, F.lit(True)).count() == 0
