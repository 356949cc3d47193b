from starloom.llm.licence_texts import FULL_TEXTS, known_licences
from starloom.llm.licences import find_licences


def test_entire_texts_match_in_any_spelling(spark):
    mit = dict(FULL_TEXTS)["MIT"]
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2020 Somebody\n" + mit.upper().replace("SUBLICENSE", "sub-licence")),
        (2, "Prose.\n  ** Licensed under the Apache Licence version 2.0 **\nMore prose.\nReleased under the MIT License."),
        (3, "It is released under the MIT License, they say."),
        (4, mit + " But not quite."),
        (5, None), (6, ""), (7, "© 2020\n!!"), (8, "SPDX-License-Identifier: CC-BY-NC-4.0"), (8, "Licensed under CC BY-NC 4.0"),
    ], "doc_id int, text string")
    known = spark.createDataFrame(known_licences(), "licence string, text string")
    got = sorted(map(tuple, find_licences(docs, known).collect()))
    assert got == [(1, "MIT", 0), (2, "Apache-2.0", 2), (2, "MIT", 4), (8, "CC-BY-NC-4.0", 0), (8, "CC-BY-NC-4.0", 0)]
    assert find_licences(docs.limit(0), known).count() == 0
    assert find_licences(docs, known.limit(0)).count() == 0
