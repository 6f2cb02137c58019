"""The manifest against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest

from reviewprep.llm.manifest import verify_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, new_chars long, tree string, pos long"


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row, n_chars):
    values = (row[0], row[1], row[2], n_chars, row[4])
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root and each node's path as (sibling, whether it stands left)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for p, i in enumerate(at):
            if i ^ 1 < len(nodes):
                paths[p].append((nodes[i ^ 1], i & 1))
            else:
                paths[p].append(("", 0))
        at = [i // 2 for i in at]
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    first = lambda v: (v is not None, v)
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (first(r[0]), leaf(r, r[3]))) for lang in langs]
    trees = [tree([leaf(r, r[3]) for r in g]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    out = []
    for g, (subroot, paths), above in zip(groups, trees, upper):
        for r, path in zip(g, paths):
            now = leaf(r, r[5])
            for sibling, left in path + above:
                now = h(sibling, now) if left else h(now, sibling)
            out.append((r[0], leaf(r, r[3]), subroot, root, "".join(s for s, _ in path + above), now, now == root))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, "".join(p[1:] for p in r.path), r.received_root, r.verified)
                   for r in df.collect()), key=str)


def made_up_rows(n, langs):
    """Rows made up for the test, some changed on the way, with gaps in every column."""
    return [(None if i % 31 == 5 else i * 7 % n, None if i % 5 == 0 else "s", langs[i * i % len(langs)],
             None if i % 6 == 0 else i, None if i % 11 == 0 else "é " * (i % 4), None if i % 6 == 0 else i + (i % 3 == 0), "x", 1)
            for i in range(n)]


@pytest.mark.parametrize("n, langs", [(1, ["a"]), (2, [None]), (3, ["b", None]), (70, ["a", "b", "ü", None, "Z"]), (41, ["a"])])
def test_roots_paths_and_versions(spark, n, langs):
    rows = made_up_rows(n, langs)  # in blocks of four, so that a few rows make several tiers
    found = verify_rows(spark.createDataFrame(rows, SCHEMA), {"n_chars": "new_chars"}, block_levels=2)
    assert result(found) == expected(rows)


def test_repeated_rows_and_copied_nodes(spark):
    rows = [(1, "s", "a", 3, "one", 3, "x", 1)] * 3 + [(2, "s", "a", 3, "two", 4, "x", 1), (3, "s", "b", 3, "two", 3, "x", 1)]
    found = verify_rows(spark.createDataFrame(rows, SCHEMA), {"n_chars": "new_chars"}).collect()
    assert result(verify_rows(spark.createDataFrame(rows, SCHEMA), {"n_chars": "new_chars"})) == expected(rows)
    for r in found:
        assert (r.copies is None) == r.verified
        if r.copies:  # only the ancestors are new, the last of them the root
            assert len(r.copies) == len(r.path) and r.copies[-1] == r.received_root


def test_empty_table(spark):
    found = verify_rows(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and found.columns[0] == "doc_id"
