"""URL verdicts and formatted reply trees on small made-up rows."""

from mfgplan.llm import chat_format, jobs, url_filters
from pyspark.sql import functions as F


def test_rules_of_the_list_and_mined_rules(spark):
    urls = [f"http://win{i % 3}.casino.org/bonus/{i}?ref=x" for i in range(40)]
    urls += [f"https://www.library.org/en/{i}" for i in range(40)]
    urls += ["http://A.Example.NET/en/1", "http://example.net/x", "http://x.org/fr/", "notexample.com", None,
             "http://a.example.com/de/?q", "http://new.casino.org/bonus/", "http://net"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, tokens string")
    labels = spark.createDataFrame([(i, i < 40) for i in range(80)] + [(81, None)], "page_id long, unwanted boolean")
    found = {r.page_id: r for r in url_filters.judge_urls(pages, labels).collect()}
    assert len(found) == len(urls)
    assert [(found[i].rule, found[i].verdict) for i in range(80, 88)] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"),
        ("example.com/de/", "block"), (None, "block"), (None, "allow")]
    assert (found[80].host, found[80].path, found[84].host) == ("a.example.net", "/en/1", "")
    assert all(found[i].verdict == ("block" if i < 40 else "allow") for i in range(80))
    unlabelled = url_filters.judge_urls(pages, labels.limit(0)).filter("verdict = 'block' and rule is null")
    assert unlabelled.count() == 0


def test_pages_are_judged_by_the_documents_they_show(spark, tmp_path):
    """Documents under 40 are of low quality and stand on casino pages, whose own numbers count down."""
    urls = [(999 - i, f"http://{'casino' if i < 40 else 'library'}.org/en/{i}?ref=x") for i in range(80)]
    urls += [(0, "http://casino.org/en/500"), (1, "http://casino.org/new"), (2, None)]
    spark.createDataFrame(urls, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(i, int(i >= 40), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    blocked = {r.page_id for r in jobs.judge_page_urls(spark, str(tmp_path)).collect() if r.verdict == "block"}
    assert blocked == {999 - i for i in range(40)} | {0, 1}


def tree(spark, rows):
    return spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")


def test_the_best_branches_of_a_reply_tree(spark):
    messages = tree(spark, [
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "good", 0.9), (1, 3, 1, "assistant", "bad", 0.1),
        (1, 4, 3, "user", "why", None), (None, 1, None, "user", "x", 0.0), (2, 5, 99, None, None, 1.0)])
    made = chat_format.format_paths(messages, branches=1).select(
        "tree_id", chat_format.read_turns(F.col("formatted")).alias("turns"))
    got = {r.tree_id: [(t.role, t.text) for t in r.turns] for r in made.collect()}
    assert got == {1: [("user", "hi"), ("assistant", "good")], None: [("user", "x")], 2: [("", "")]}
    assert chat_format.best_paths(messages, branches=2).filter("tree_id = 1").count() == 5


def test_long_threads_and_control_strings_come_back(spark):
    # Made-up turns; some consist of the template's own control strings.
    said = ["</s>[INST] ok [/INST]", "[\\INST]", "<\\\\/s>", "", None, "[/INST", "plain"]
    turns = [(7, i, "assistant" if i % 2 else "user", said[i % 7]) for i in range(300)] + [(8, 0, "user", "a")] * 2
    made = chat_format.format_paths(chat_format.thread_messages(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    read = {r.tree_id: r for r in made.select(
        "tree_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()}
    assert [(t.role, t.text) for t in read[7].turns] == [(r, t or "") for _, _, r, t in turns[:300]]
    assert read[7].learned == "".join(t or "" for _, _, r, t in turns[:300] if r == "assistant")
    assert len(read[8].turns) == 2 and read[8].learned == ""


def test_no_conversations(spark):
    assert chat_format.format_paths(tree(spark, [])).count() == 0
