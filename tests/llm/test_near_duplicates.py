import re

from worklens.llm import near_duplicates as nd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def grouped_by_hand(rows):
    sets = {doc: shingles(text) for doc, text in rows}
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


def test_groups_equal_those_found_by_comparing_all_pairs(docs, rows):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.group_near_duplicates(docs).collect()}
    assert found == grouped_by_hand([row[:2] for row in rows])


def test_large_nodes_branch_and_keep_their_links(docs, rows, monkeypatch):
    monkeypatch.setattr(nd, "SMALL", 5)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.group_near_duplicates(docs).collect()}
    assert found == grouped_by_hand([row[:2] for row in rows])


def test_chains_join_into_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 90), (70, 90)], "a long, b long")
    found = {r.doc_id: r.component_id for r in nd.components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 70: 50, 90: 50}


def test_documents_without_id_stay(spark, no_docs):
    odd = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (7, "a b c d e f")], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in nd.first_of_each_group(odd).collect()) == [0, 4, 4]
    assert nd.group_near_duplicates(no_docs).count() == 0


def test_links_to_members_beside_the_pivot_of_a_large_node(spark, monkeypatch):
    monkeypatch.setattr(nd, "SMALL", 5)
    first = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(first[:-1] + [f"end{i}"])) for i in range(1, 10)]
    beside = first[:-5] + [f"new{i}" for i in range(5)]
    # The last text is similar enough to this one only.
    rows += [(10, " ".join(beside)), (11, " ".join([f"other{i}" for i in range(24)] + beside[24:]))]
    found = nd.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == grouped_by_hand(rows)
    assert {r.component_id for r in found.collect()} == {1}


def test_nodes_are_not_joined_anew_each_time_they_are_read(docs, monkeypatch, capsys):
    """Else plans grow with every level of large nodes, and the driver holds them."""
    monkeypatch.setattr(nd, "SMALL", 5)
    sets = docs.mapInArrow(nd._sketch, "doc_id long, n_shingles long, set_name string, tokens array<int>, marks binary").where("n_shingles > 0")
    nodes, links = nd._tree_nodes(sets.select("doc_id", "tokens", "marks"), docs)
    capsys.readouterr()
    nodes.explain()
    assert links is not None and "Join" not in capsys.readouterr().out


def digits_of_estimated_sizes(frame, capsys):
    capsys.readouterr()
    frame.explain("cost")
    return max(map(int, re.findall(r"E\+(\d+)", capsys.readouterr().out)), default=0)


def test_estimated_sizes_do_not_grow_with_the_rounds(spark, capsys):
    """Else a large corpus, which takes more rounds, fills the driver's memory with the digits of these numbers."""
    groups = nd.components(spark.createDataFrame([(i, i + 1) for i in range(16)], "a long, b long"))
    assert {r.component_id for r in groups.collect()} == {0}
    assert digits_of_estimated_sizes(groups, capsys) < 100


def test_estimated_sizes_do_not_grow_with_the_levels(spark, monkeypatch, capsys):
    monkeypatch.setattr(nd, "SMALL", 3)
    monkeypatch.setattr(nd, "FEW", 1)
    # Made-up tokens: all documents share those that branch the first tree four times, and no others.
    rows = [(doc, f"text {doc}", [7 if place in (0, 13, 26, 39) else 64 * doc + place + 100 for place in range(64)]) for doc in range(8)]
    sets = spark.createDataFrame(rows, "doc_id long, text string, tokens array<int>")
    nodes, _ = nd._tree_nodes(sets, sets.select("doc_id", "text"))
    assert digits_of_estimated_sizes(nodes, capsys) < 400
