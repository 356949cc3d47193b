import random

import pytest

from starloom.llm.contamination import Index, banded_alignment, characters, find_contamination, find_items


def fewest_edits(item, text):
    """Edit distance of ``item`` to the nearest substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def mutated(rng, text, edits):
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        kind = rng.randrange(3)
        out[at:at + (kind != 1)] = [] if kind == 0 else [rng.choice("xyzé")]
    return "".join(out)


def test_alignment_in_a_wide_band_is_the_edit_distance():
    rng = random.Random(4)
    for _ in range(60):
        item = "".join(rng.choice("ab ") for _ in range(rng.randint(1, 15)))
        text = "".join(rng.choice("ab ") for _ in range(rng.randint(0, 30)))
        edits, _ = banded_alignment(characters(item), characters(text), -len(item), len(item) + len(text) + 1)
        assert edits == fewest_edits(item, text)


@pytest.mark.parametrize("index_chars", [4_000_000, 1000])
def test_equals_brute_force(spark, index_chars):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(k, prose(rng.randint(12, 45))) for k in range(12)] + [(90, None), (91, ""), (92, "short"), (0, "x" * 60)]
    docs = [(0, None), (1, ""), (2, "x" * 59), (3, "x" * 300)]
    for k in range(50):
        item = rng.choice(items[:12])[1]
        planted = mutated(rng, item, rng.randint(0, len(item) // 8))
        docs.append((10 + k, prose(rng.randint(0, 60)) + planted.upper().replace(" ", "\n") + prose(rng.randint(0, 60))))
    table = spark.createDataFrame(docs, "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in
           find_contamination(table, benchmark, index_chars=index_chars).collect()}
    expected = set()
    for doc, text in docs:
        for item, wanted in items:
            if wanted and len(wanted) >= 10:
                budget = min(int(0.08 * len(wanted)), (len(wanted) - 10) // 11)
                if (edits := fewest_edits(characters(wanted).tolist(), characters(text or "").tolist())) <= budget:
                    expected.add((doc, item, edits))
    assert got == expected and len(expected) > 20
    assert find_contamination(table.limit(0), benchmark).count() == 0
    assert find_contamination(table, benchmark.limit(0)).count() == 0


def test_long_texts_are_searched_in_parts():
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh ") for _ in range(5000))
    index = Index.build([text[k:k + 120] for k in range(0, 4800, 97)], 10, 0.08)
    assert find_items([text], index, 10, size=300) == find_items([text], index, 10)
    assert len(find_items([text], index, 10)) == len(index.items)
