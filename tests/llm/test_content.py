"""Language, toxicity, licence and benchmark operators on small built texts."""

import random

from pyspark.sql import functions as F

from tidewater.llm import decontaminate, language, licenses, toxicity


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sche", "ngt", "ber", "lich"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(20))

    rows = [(text(lang), lang) for lang in syllables for _ in range(60)] + [(None, "aa"), ("x", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(lang, text(lang)) for lang in syllables for _ in range(30)] + [("und", None), ("und", ""), ("und", "12 _ 3!")]
    out = spark.createDataFrame(tests, "want string, text string").select("want", language.language_of(F.col("text"), model).alias("f")).select("want", "f.*").collect()
    assert all(r["want"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in out)
    untrained = language.train(spark.createDataFrame([], "text string, lang string"))
    assert spark.range(1).select(language.language_of(F.lit("word"), untrained).alias("f")).first()["f"]["lang_pred"] == "und"


def test_toxicity_separates_unseen_texts(spark):
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("gar", "hou", "tre", "wal") for b in ("den", "ses", "eline", "king")]

    def text(toxic):  # "blorfhead" is an insult made up for this test
        words = rng.choices(plain, k=30)
        return " ".join([*words, *(["you", "blorfhead"] if toxic else []), *rng.choices(plain, k=10)])

    rows = [(text(i % 2), i % 2) for i in range(300)] + [(None, 1), ("x", None)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    tests = [(i % 2, text(i % 2)) for i in range(60)] + [(0, None), (0, "")]
    out = spark.createDataFrame(tests, "toxic int, text string").select("toxic", toxicity.toxicity_of(F.col("text"), model).alias("score")).collect()
    assert all((r["score"] >= 0.7) == bool(r["toxic"]) and 0 <= r["score"] <= 1 for r in out)


def test_clauses_are_read_with_their_negations_targets_and_reports():
    # Short sentences made up for this test; "idiot" stands for a learned insult.
    lexicon = toxicity.Lexicon(frozenset(["idio"]))

    def patterns(text):
        return {toxicity.PATTERNS[i] for i in toxicity.clause_patterns(text, lexicon).nonzero()[0]}
    kind, denied, reported, aimed = "insult", True, True, True
    assert patterns("you are an idiot") == {(kind, False, False, aimed)}
    assert patterns("you aren't an idiot") == patterns("you don’t look like an idiot") == {(kind, denied, False, aimed)}
    assert patterns("what an idiot, he said") == {(kind, False, reported, aimed)}
    assert patterns("I will kill you") == patterns("I am killing you") == patterns("ich schlage dich") == {("threat", False, False, aimed)}
    assert patterns("kill the lights") == {("threat", False, False, False)}
    assert patterns("a quiet day. nothing here") == patterns("") == patterns(None) == set()


def test_licence_notices_are_found_anywhere_in_a_text(spark):
    filler = "some other words that say nothing about rights " * 50
    mit = next(text for name, text in licenses.NOTICES if name == "MIT" and len(text) > 100)
    mpl = next(text for name, text in licenses.NOTICES if name == "MPL-2.0")
    texts = [None, "", "all rights", filler, filler + mit + filler, filler + mit.replace("Software", "Program", 1), "x. All rights reserved.\nLicensed under CC BY-SA 4.0.", mit[:150],
             *[" ".join(mpl.split()[:-cut]) for cut in (1, 2)]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = {(r["doc_id"], r["license"]) for r in licenses.license_notices(docs).collect()}
    assert found == {(4, "MIT"), (5, "MIT"), (6, "LicenseRef-All-rights-reserved"), (6, "CC-BY-SA-4.0"), (8, "MPL-2.0"), (9, "MPL-2.0")}
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_each_notice_gives_its_own_licence(spark):
    filler = " some other words that say nothing about rights " * 5
    docs = spark.createDataFrame([(i, filler + text + filler) for i, (_, text) in enumerate(licenses.NOTICES)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.license_notices(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(licenses.NOTICES)]
    assert {"GPL-2.0", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "ISC", "CC0-1.0", "EPL-2.0", "Unlicense"} <= {name for _, name in found}


def test_copies_of_test_items_are_found_and_located(spark):
    item = "Which of the seven rivers crosses the old northern capital before it reaches the sea"
    edited = item.replace("seven", "many").replace("old ", "")
    filler = "the sea and the old rivers of the capital " * 30
    texts = [None, "", filler, f"{filler}{item}? {filler}", f"{filler}{edited}", item.upper()]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "too short"), (7, item)], "item_id long, text string")
    out = {r["doc_id"]: r for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert set(out) == {3, 4, 5} and {r["item_id"] for r in out.values()} == {7}
    assert out[3]["score"] == 1 and texts[3][out[3]["start"]:out[3]["end"]] == item and out[4]["score"] < 1
    assert decontaminate.without_contaminated(docs, benchmark).count() == 3
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0 == decontaminate.contaminated(docs.limit(0), benchmark).count()


def test_excerpts_of_long_items_are_found(spark):
    words = [f"word{i}" for i in range(500)]
    texts = [" ".join(["before", *words[a:b], "after"]) for a, b in ((100, 300), (471, 500), (0, 22), (50, 60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["score"], texts[r["doc_id"]][r["start"]:r["end"]]) for r in found} == {
        0: (0.4, " ".join(words[100:300])), 1: (0.058, " ".join(words[471:])), 2: (0.044, " ".join(words[:22]))}


def test_copies_in_scripts_without_spaces_are_found(spark):
    items = ["哪一条河流经过北方的古都", "どの川が北の古い都を流れていますか", "แม่น้ำสายใดไหลผ่านเมืองหลวงเก่า"]
    docs = spark.createDataFrame([(i, f"前文。{item}? 12") for i, item in enumerate(items)], "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["score"], r["start"], r["end"]) for r in found) == [(i, i, 1, 3, 3 + len(item)) for i, item in enumerate(items)]


def test_copies_with_any_word_replaced_are_found(spark):
    items = ["one small lamp lit seven rooms", "Which of the seven rivers crosses the old northern capital before it reaches the sea"]
    edited = []
    for i, item in enumerate(items):
        words = item.split()
        edited += [(i, " ".join([*words[:at], "another", *words[at + 1:]])) for at in range(len(words))]
    words = items[1].split()
    edited += [(1, " ".join("another" if at % 5 == kept else w for at, w in enumerate(words))) for kept in range(5)]
    docs = spark.createDataFrame([(n, f"before it {text} and after") for n, (_, text) in enumerate(edited)], "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(n, i) for n, (i, _) in enumerate(edited)]


def test_short_items_are_found_as_whole_lines(spark):
    texts = ["before\n- Who wrote it?\nafter", "who wrote it and why", "x who wrote it", "WHO wrote  it", "one\n\nwho wrote it."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame([(1, "Who wrote it?")], "item_id long, text string")).collect()
    assert {r["doc_id"]: texts[r["doc_id"]][r["start"]:r["end"]] for r in found} == {0: "Who wrote it", 3: "WHO wrote  it", 4: "who wrote it"}


def test_common_openings_are_no_seeds():
    rng = random.Random(4)
    items = [(i, decontaminate.words_of("Which of the following is " + " ".join(f"w{rng.randrange(5000)}" for _ in range(12)))) for i in range(2000)]
    sent = decontaminate.Items(items)
    text = " ".join("which of the following is " + " ".join(f"w{rng.randrange(5000)}" for _ in range(100)) for _ in range(10))
    assert sum(len(held) for _, held in sent.read(text)[1]) < 100  # with each common n-gram a seed: 60,000
    copy = " ".join(items[77][1][:9] + ["another"] + items[77][1][10:])
    assert [items[i][0] for i, *_ in decontaminate.passages(sent, f"{text} {copy} {text}")] == [77]
    same = decontaminate.Items([(i, items[0][1]) for i in range(40)])  # items that are all alike have no rare n-gram
    assert len(decontaminate.passages(same, " ".join(items[0][1]))) == 40
