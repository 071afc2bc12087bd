from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stormlake.llm.conversation_trie import digest_turns, last_turns, prefix_trie

# Conversations made up for this test: (id, turn, role, text). The last ones are 20 turns long and part at turn 18.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "bot", "hello"), (2, 0, "user", "hi"), (2, 1, "bot", "hello"), (2, 2, "user", "bye"),
    (3, 0, "user", "hi"), (3, 1, "bot", "what?"), (4, None, None, None), (4, 0, "user", "hi"), (5, None, "", ""), (5, 0, "user", "hi"),
    (6, 0, "us", "erhi"), (None, 0, "user", "lost"), (7, 0, "user", "hi"), (7, 0, "user", "hi"),
] + [(c, t, "user", f"turn {t if t < 18 else (c, t)}") for c in (8, 9) for t in range(20)]
SCHEMA = "conv_id long, turn long, role string, text string, node string"


def test_counts_of_all_prefixes_match_plain_python(spark):
    table = spark.createDataFrame([(*t, "extra") for t in TURNS], SCHEMA)
    empty = spark.createDataFrame([(10,)], "conv_id long").withColumns({"turn": F.lit(None).cast("long"), "content": F.lit(None)})
    turns = digest_turns(table)
    trie = prefix_trie(turns.union(empty.select("conv_id", "turn", F.col("content").cast(turns.schema["content"].dataType))))

    conversations = defaultdict(list) | {10: []}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1])):
        if conv:
            conversations[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in conversations.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    expected = {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()}

    fields = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    rows = trie.nodes.select(*fields).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected

    ends = trie.ends.join(trie.nodes.select("node", "depth", F.col("conv_id").alias("smallest")), "node").collect()
    assert {(r["conv_id"], r["smallest"], r["depth"]) for r in ends} == {(c, min(members[tuple(p)]), len(p)) for c, p in conversations.items()}
    last = last_turns(trie.nodes, table).select("conv_id", "depth", "role", "text").collect()
    assert {tuple(r) for r in last} == {(min(m), len(p), *p[-1]) for p, m in members.items() if p}


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(digest_turns(spark.createDataFrame([], SCHEMA))).nodes.count() == 0
