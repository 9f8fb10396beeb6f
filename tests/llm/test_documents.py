"""Near-duplicates, quality rules, decontamination, languages and tool calls on small rows."""

import json
import os
import re
from collections import Counter

import numpy as np

from marketspark.llm import components, decontaminate, langid, quality, simhash, toolcalls


def test_trie_links_against_all_pairs():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 200).astype(np.uint64)
    keys = np.unique(np.concatenate([base, *(base ^ np.uint64(1 << int(i)) for i in draw.integers(0, 64, 6))]))
    got = {tuple(sorted(p)) for i, j in simhash.trie_links(keys, 16, 3) for p in zip(i.tolist(), j.tolist())}
    near = np.bitwise_count(keys[:, None] ^ keys) <= 3
    below = keys[:, None] >> np.uint64(48) == keys >> np.uint64(48)
    assert got == {(i, j) for i, j in np.argwhere(near & below).tolist() if i < j}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, k) for k in range(2, 60)] + [(7, 7)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{k: 1 for k in range(1, 60)}}


def test_near_duplicates_against_all_pairs(docs, rows, empty):
    got = simhash.near_duplicates(docs).collect()
    prints = np.array([simhash.fingerprint_of((t or "").encode(), 3) for _, t in rows], np.int64)
    ids = np.array([10**9 if i is None else i for i, _ in rows])
    near = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= 3
    label = ids
    for _ in rows:
        label = np.where(near, label, 10**9).min(1)
    full = [tuple(10**9 if v is None else v for v in r) for r in got]
    assert sorted(full) == sorted(zip(ids.tolist(), prints.tolist(), label.tolist()))
    assert simhash.near_duplicates(empty).count() == 0


def test_quality_counts(docs, rows, empty):
    def counts(text):
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    got = quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((i, *counts(t or "")) for i, t in rows), key=repr)
    assert quality.judge(empty).count() == 0


def test_quality_keeps_good_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    judged = quality.judge(spark.read.parquet(f"{root}/documents.parquet")).where("not base_failed")
    kept = {r.quality: r.share for r in judged.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").groupBy("quality").agg({"kept": "count"}).withColumnRenamed("count(kept)", "share").collect()}
    good = judged.where("kept").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").groupBy("quality").count().collect()
    good = {r.quality: r["count"] for r in good}
    assert good[1] == kept[1] and good.get(0, 0) < 0.2 * kept[0]


def test_quality_rejects_spam_that_is_a_large_part_of_its_group(spark):
    # Made-up documents: two in five of them are full of currency signs.
    draw = np.random.default_rng(3)
    vocabulary = ["".join(draw.choice(list("aeinorst"), k)) for k in draw.integers(2, 9, 3000)]
    texts = [" ".join(draw.choice(vocabulary, draw.integers(40, 120))) for _ in range(500)]
    texts = [t.replace(" ", " $$$ ") if i % 5 < 2 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    judged = quality.judge(docs).where("not base_failed").collect()
    assert len(judged) == 500 and all(r.kept == (r.doc_id % 5 >= 2) for r in judged)


def test_edited_passages_are_found(spark, docs, empty):
    item = " ".join(f"Item{i}" for i in range(30))
    edited = item.replace("Item4 ", "").replace("Item11", "changed").replace("Item20", "item20, more")
    texts = [(1, f"x y {item} z"), (2, f"{edited}."), (3, "Item1 Item2 Item3 and nothing else"), (4, None), (5, "")]
    found = decontaminate.find_passages(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(7, item), (7, item), (8, None), (9, "a b")], "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert [(r.score, r.first_word, r.end_word) for r in found if r.doc_id == 1] == [(1.0, 2, 32)]
    assert decontaminate.find_passages(docs, empty.selectExpr("doc_id item_id", "text")).count() == 0


def test_an_edited_passage_in_many_documents_is_found(spark):
    words = [f"item{i}" for i in range(38)]
    edited = " ".join("changed" if i % 5 == 3 and i < 34 else w for i, w in enumerate(words))
    few_left = " ".join("changed" if i in (3, 7, 11, 15, 19, 23, 27) else w for i, w in enumerate(words))
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    for copies in ([edited] * 6, [few_left] * 12, [few_left] * 12 + [" ".join(words)]):
        texts = spark.createDataFrame([(i, f"before {t} after") for i, t in enumerate(copies)], "doc_id long, text string")
        assert {r.doc_id for r in decontaminate.find_passages(texts, benchmark).collect()} == set(range(len(copies)))


def test_long_quotes_of_longer_items_are_found(spark):
    def words(name, n):
        return [f"{name}{i}" for i in range(n)]

    question, reading = words("question", 59), words("reading", 300)
    texts = [(1, question[20:45]), (2, reading[100:240]), (3, reading[:13]), (4, reading[:12]), (5, question[:6] + ["other"] * 6 + question[50:56])]
    found = decontaminate.find_passages(
        spark.createDataFrame([(i, " ".join(["before", *t, "after"])) for i, t in texts], "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(question)), (8, " ".join(reading))], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.end_word) for r in found} == {(1, 7, 1, 26), (2, 8, 1, 141), (3, 8, 1, 14)}


def test_each_of_several_copies_in_one_text_is_found():
    words = [f"item{i}" for i in range(30)]
    items = decontaminate.Items([(7, " ".join(words))], 0.5, 13)

    def found(*parts):
        return sorted(p[2:] for p in decontaminate.passages(items, " ".join(w for part in parts for w in part)))

    assert found(words[:16], words) == [(0, 16), (16, 46)]
    assert found(words, words[14:], ["other"], words[:15]) == [(0, 30), (30, 46), (47, 62)]
    assert found(*[words] * 500) == [(30 * k, 30 * k + 30) for k in range(500)]


def best_alignment(item, text):
    """The best local alignment's score, by the plain table of all prefixes."""
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        row = [0]
        for k, other in enumerate(text):
            row.append(max(0, above[k] + (1 if word == other else -1), above[k + 1] - 1, row[k] - 1))
        above, best = row, max(best, *row)
    return best


def test_passages_against_aligning_everything():
    rng = np.random.default_rng(5)
    common = ["which", "of", "the", "following", "is", "a"]
    bank = [
        [str(w) for w in rng.choice(common + [f"w{i}_{k}" for k in range(20)], rng.integers(3, 60))] for i in range(40)
    ] + [[f"third{k}" for k in range(59)], ["a1", "b2", "c3", "d4", "e5"]]
    texts = [["changed" if k % 3 == 2 else w for k, w in enumerate(bank[-2])], ["a1", "b2", "ZZ", "d4", "e5"]]
    for _ in range(600):
        item = bank[rng.integers(len(bank))]
        share = rng.uniform(0, 0.5)
        edited = []
        for word in item[rng.integers(0, len(item) // 2 + 1) :]:
            edit = rng.integers(3) if rng.random() < share else 3
            edited += [[], ["new"], [word, "more"], [word]][edit]
        texts.append([str(w) for w in rng.choice(common, 5)] + edited + [str(w) for w in rng.choice(common, 5)])
    items = decontaminate.Items([(i, " ".join(words)) for i, words in enumerate(bank)], 0.5, 13)
    found = 0
    for text in texts:
        want = {i for i, item in enumerate(bank) if best_alignment(item, text) >= max(3, min(len(item) / 2, 13))}
        assert {p[0] for p in decontaminate.passages(items, " ".join(text))} == want
        found += len(want)
    assert found > 300 and all(list(decontaminate.passages(items, " ".join(t))) for t in texts[:2])


def test_languages_of_held_out_documents(spark, data_dir, docs, empty):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = langid.fit(table.where("crc32(cast(doc_id as string)) % 3 != 1").selectExpr("*", "1 as n", "2 as place"))
    rest = langid.identify(table.where("crc32(cast(doc_id as string)) % 3 = 1"), model)
    assert rest.where("lang = language.lang").count() > 0.97 * rest.count()
    odd = langid.identify(docs, model).collect()
    assert {r.language.lang for r in odd if not (r.text or "").strip()} == {"und"}
    assert {r.language.lang for r in langid.identify(docs, langid.fit(empty)).collect()} == {"und"}


def test_tool_calls(spark):
    # Made-up turns of one conversation.
    def call(id, name, **arguments):
        return (id, name, json.dumps(arguments))

    asked = [
        call("b", "count", of="$a"), call("a", "search", query="x", top=3), call("c", "search", query=1), call("d", "fly"),
        ("e", "search", "{bad"), call(None, "search", query="x"), call("a", "search", query="again"), call("f", "search", query="$g"),
        call("g", "search", query="$f"), call("h", "search", query="late"), ("i", "search", '{"query":"x","query":"y"}'),
    ]
    messages = [(1, 0, "assistant", None, asked, None)] + [(1, k, "tool", f"result {i}", None, i) for k, i in enumerate("abfgz", start=1)]
    frame = spark.createDataFrame(messages, "conv_id long, turn int, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    tools = spark.createDataFrame(
        [("search", [("query", "string", True), ("top", "integer", False)]), ("count", [("of", "string", True)])],
        "name string, parameters array<struct<name:string,type:string,required:boolean>>",
    )
    found = {r.place: r for r in toolcalls.link_tool_calls(frame, tools).collect()}
    assert [found[k].problem for k in range(11)] == [
        None, None, "bad_arguments", "unknown_tool", "bad_json", "no_id", "repeated_id", "circular", "circular", "no_result", "bad_json"
    ]
    assert (found[0].wave, found[1].wave) == (1, 0)
    assert found[1].record == '{"arguments":{"query":"x","top":3},"id":"a","name":"search","result":"result a"}'
    assert toolcalls.link_tool_calls(frame.where("false"), tools).count() == 0
