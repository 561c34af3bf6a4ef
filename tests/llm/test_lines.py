import numpy as np

from tributary.llm import lines

LONG = "This notice is long enough to be compared as a line."


def plain(rows):
    """The rule stated over Python dictionaries."""
    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = {}
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                if len(key(line)) >= 40:
                    holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if doc_id is None or len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect()), key=str)


def odd_rows():
    umlauts = "ä" * 39
    rows = [(i, f"{LONG}\nown line {i}\n\t{LONG.upper()} \n{umlauts}") for i in range(1, 8)]
    rows += [(7, "second row of the same document\n" + LONG), (7, "second row of the same document\n" + LONG)]
    rows += [(20 + i, f"{umlauts}Ä\r\n" + "only four documents hold this line of text" * (i < 4)) for i in range(6)]
    return rows + [(40, None), (41, ""), (42, "\n\n"), (None, LONG), (43, LONG[:30] + "\n" + "x y " * 50_000)]


def test_odd_documents_match_the_rule(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(i, t, i, "z") for i, t in rows], "doc_id long, text string, n_lines long, key string")
    found = lines.drop_repeated_lines(docs)
    assert sorted(found.columns) == ["doc_id", "key", "n_dropped", "n_lines", "text"]
    assert result(found) == plain(rows)
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_added_and_removed_documents_leave_no_trace(spark):
    rows = odd_rows()
    frame = lambda part: spark.createDataFrame(part, "doc_id long, text string")
    index = lines.build(frame(rows[:5]))
    index = lines.add_documents(index, frame(rows[5:]))
    assert result(lines.drop_repeated_lines(frame(rows), index)) == plain(rows)
    rest = [r for r in rows if r[0] not in (1, 2, 7, 25)]
    index = lines.remove_documents(index, frame([r for r in rows if r[0] in (1, 2, 7, 25)]))
    assert result(lines.drop_repeated_lines(frame(rest), index)) == plain(rest)


def test_filter_holds_what_was_added_and_not_removed():
    keys = np.random.default_rng(3).integers(0, 2**63, (3000, 2)).astype(np.uint64)
    held = lines.CuckooFilter(256)  # 1024 places, so most of the keys spill
    held.add(keys[:1500])
    held = lines.CuckooFilter.load(held.dump())
    assert held.holds(keys[:1500]).all() and held.spill
    held.remove(keys[:1200])
    assert held.holds(keys[1200:1500]).all()
    assert held.holds(keys[1500:]).mean() < 0.05
    held.remove(keys[1200:1500])
    assert not held.slots.any() and not held.spill
