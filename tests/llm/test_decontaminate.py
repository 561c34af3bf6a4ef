import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm import decontaminate


def plain_closest(item, text):
    """Sellers' dynamic programme."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        last, row = row, [0]
        for i, x in enumerate(item):
            row.append(min(last[i] + (x != c), last[i + 1] + 1, row[i] + 1))
        best = min(best, row[-1])
    return best


@settings(max_examples=300, deadline=None)
@given(st.text("ab c", min_size=1, max_size=70), st.text("ab c", max_size=90))
def test_distance_matches_the_dynamic_programme(item, text):
    assert decontaminate.closest(item, text) == plain_closest(item, text)


def edited(text, edits, random):
    for _ in range(edits):
        at = int(random.integers(0, len(text)))
        text = text[:at] + random.choice(["", "q", text[at] + "z"]) + text[at + 1:]
    return text


def test_edited_items_are_found_and_others_left(spark):
    random = np.random.default_rng(8)
    word = lambda: "".join(random.choice(list("abcdefghij"), int(random.integers(2, 8))))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(30)) for i in range(8)] + [(50, "too short"), (51, None), (52, ""), (3, "A second row   of one item, long enough to count.")]
    docs = [(i, prose(40) + " " + edited(items[i % 8][1], i % 14, random).upper() + "\n" + prose(40)) for i in range(60)]
    docs += [(100 + i, prose(200)) for i in range(20)]
    docs += [(200, None), (201, ""), (None, items[1][1]), (202, "too short"), (205, "Is it (Too\nshort)?"), (206, "too shorter"), (207, "too shirt"), (208, "too shorter, too short"), (203, "x " * 100_000 + items[3][1]), (203, items[3][1][2:]), (204, items[-1][1])]
    rows = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, edits int")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    expected = {}
    for doc_id, text in docs:
        text = decontaminate.normal(text)
        for item_id, item in items:
            item = decontaminate.normal(item)
            if len(item) >= 40 and (len(text) < 5000 or item in text):
                edits = 0 if item in text else plain_closest(item, text)
                if edits <= int(len(item) * decontaminate.EDIT_RATE):
                    expected[doc_id, item_id] = min(edits, expected.get((doc_id, item_id), edits))
    expected |= {(doc_id, 50): 0 for doc_id in (202, 205, 208)}  # a short item counts unedited and as whole words
    for block in (decontaminate.BLOCK_CHARS, 300):
        found = decontaminate.find_leaks(rows, benchmark, block_chars=block).collect()
        assert {(r.doc_id, r.item_id): r.edits for r in found} == expected and len(found) == len(expected)
    clean = decontaminate.clean_documents(rows, benchmark)
    assert clean.columns == rows.columns
    leaked = {d for d, _ in expected if d is not None}
    assert sorted(map(str, (r.doc_id for r in clean.collect()))) == sorted(str(d) for d, _ in docs if d not in leaked)
    assert decontaminate.find_leaks(rows.limit(0), benchmark).count() == decontaminate.find_leaks(rows, benchmark.limit(0)).count() == 0
