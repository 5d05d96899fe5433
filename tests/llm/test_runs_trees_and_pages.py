"""Periodic runs, the conversation tree and main texts against plain versions and hand-made pages."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tradewire.llm import conversation_trie, list_ranking, main_text, periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            smaller = any(all(run[i] == run[i + p] for i in range(len(run) - p)) for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=9), st.integers(1, 7)), max_size=6))
def test_runs_equal_plain_search(parts):
    words = [w for unit, times in parts for w in unit * times]
    texts = ["x y", " ".join(words), None, " \t".join(words) + "\n"]
    for text, got in zip(texts, periodic_runs._scan(pa.array(texts, pa.string())).to_pylist()):
        own = (text or "").split()
        runs = plain_runs(own)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r.values()) for r in got["runs"]] == runs
        assert got["collapsed"] == " ".join(w for i, w in enumerate(own) if i not in dropped)


def test_run_columns_on_odd_rows(spark):
    rows = [(1, "a " * 9, "x"), (None, None, "x"), (2, "", None), (2, "", None), (3, "a b c", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(map(tuple, periodic_runs.run_digests(docs).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect()), key=str)
    nothing = (0, None, None, None, None)
    assert got == sorted([(1, 1, 0, 9, 1, 9000), (None, *nothing), (2, *nothing), (2, *nothing), (3, *nothing)], key=str)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("last", [5, 20_000])
def test_sums_along_a_list(spark, monkeypatch, last):
    monkeypatch.setattr(list_ranking, "LAST", last)
    order = np.random.default_rng(3).permutation(400).tolist()
    rows = [(item, after, item % 7) for item, after in zip(order, [*order[1:], None])]
    got = {r.item: r.n for r in list_ranking.sums_to_end(spark.createDataFrame(rows, "item long, next long, n long"), ["n"]).collect()}
    assert got == {item: sum(i % 7 for i in order[k:]) for k, item in enumerate(order)}


def test_tree_equals_plain_tree(spark):
    rng = random.Random(4)
    # Made-up chat turns.
    told = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "c", ""])) for _ in range(rng.randint(0, 4))] for c in range(-3, 60)}
    told |= {c: told[5] for c in range(60, 90)}
    rows = [(c, t or None, role or None, text or None) for c, turns in told.items() for t, (role, text) in enumerate(turns)]
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, turns in told.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)

    def below(node: tuple) -> tuple[int, int]:
        parts = [below(child) for child in children.get(node, ())]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts)

    expected = [(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, ())), *below(node),
                 hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, m in members.items()]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    everyone = spark.createDataFrame([(c,) for c in told], "conv_id long")
    assert sorted(map(tuple, conversation_trie.conversation_trie(turns, everyone).collect()), key=str) == sorted(expected, key=str)


def test_tree_of_no_conversations(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


PAGES = [
    ("<title>t</title><nav><a>menu</a></nav><article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>\n three<p>four</article><footer>f", "A & B one two three four"),
    ("<div class='has-sidebar'><div id=main-nav>menu</div><p>one</p><div class='cookie-notice'>ok?</div>two</div>", "one two"),
    ("<main><p>one<aside>beside</aside>two</p><section class=comments><article>said</article></section></main>", "one two"),
    ("<div class='page sidebar'><article>text</article></div>other", "text"),
    ("<article><script>'</article>'</script>a < b &lt;p&gt; &#233;<form><p>name</form></artic", "a < b <p> é"),
    ("", ""), (None, ""), ("<p", ""), ("<!-- x", ""),
]


def test_text_of_pages(spark):
    rows = [(k, None if k % 2 else f"https://example.org/{k}", html, "x") for k, (html, _) in enumerate(PAGES)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text) for r in main_text.extract_main_text(pages).collect()]
    assert sorted(got) == sorted([(k, text) for k, (_, text) in enumerate(PAGES)] + [(0, PAGES[0][1])])
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_blocks_that_pages_of_a_host_share_are_removed(spark):
    rng = random.Random(5)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))

    around, items = prose(15), "".join(f"<li>{prose(1)}</li>" for _ in range(9))
    texts = [prose(40) for _ in range(6)]
    rows = [(k, "https://Example.org/a" if k < 4 else f"https://{k}.example.org/", f"<ul>{items}</ul><div>{t}</div><div>{around}</div>") for k, t in enumerate(texts)]
    rows += [(6, "https://example.org/copy", rows[0][2])]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in (0, 1, 2, 3, 6)] == [*texts[:4], texts[0]]
    assert all(around in got[k] and texts[k] in got[k] for k in (4, 5))  # alone on their hosts
