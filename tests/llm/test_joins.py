"""Near duplicates and benchmark leaks against brute force."""

from __future__ import annotations

import random
import re

from wattline.llm import ngram_join, templates
from wattline.llm.graph import components
from wattline.llm.ngram_join import Similarity


def shingles(text, k):
    lower = {c: c + 32 for c in range(65, 91)}
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)}


def brute_components(texts, k, percent):
    sets = [shingles(t, k) for t in texts]
    of = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(of[i], of[j]), min(of[i], of[j])
                of = [new if x == old else x for x in of]
    return of


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "One", "one", "two words", "Two\tWORDS", "ö ö ö ö ö ö"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(20, 90))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    shared = rng.choices(words, k=60)  # one passage in otherwise different texts
    for _ in range(15):
        texts.append(" ".join(rng.choices(words, k=90) + shared + rng.choices(words, k=rng.randint(0, 9))))
    return texts + ["same text again and again " * 40] * 5


def test_components_equal_brute_force(spark, docs_of, folder_of):
    texts = made_up_texts()
    found = ngram_join.near_duplicate_components(spark, folder_of(documents=docs_of(texts)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}
    expected = brute_components(texts, 3, 90)
    assert got == {i: (len(shingles(t, 3)), expected[i]) for i, t in enumerate(texts)}


def test_keep_one_each_keeps_one_of_a_group_and_all_without_words(docs_of):
    texts = made_up_texts()
    docs = docs_of(texts)
    kept = ngram_join.keep_one_each(docs, Similarity(5, 80))
    of = brute_components(texts, 5, 80)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(of))


def test_keep_one_each_with_null_and_repeated_ids(docs_of):
    texts = ["a b c d e f g"] * 4 + ["h i j k l m n"] * 2 + [None, None]
    kept = ngram_join.keep_one_each(docs_of(texts, [None, 7, 7, 9, None, None, None, 7])).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept if r.text) == [
        ("7", "a b c d e f g"), ("None", "h i j k l m n")]
    assert sum(r.text is None for r in kept) == 2


def test_near_duplicates_of_no_documents(docs_of):
    assert ngram_join.keep_one_each(docs_of([])).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 100)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == dict.fromkeys(range(61), 0) | {99: 99, 100: 99}


ITEM = ("Alice bought 12 apples and 5 pears for the long trip to Paris, then Alice gave 3 apples to Bob "
        "before the train left the old station.")


def test_changed_questions_are_found_and_inconsistent_ones_are_not(spark, docs_of):
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short")], "item_id int, text string")
    changed = ITEM.replace("Alice", "Maria").replace("12", "40").replace("Paris", "Rome")
    texts = [f"Intro words. {ITEM} And more.", f"x {changed} y", ITEM[:60], None, "",
             ITEM.replace("Alice", "Maria", 1), "The trip was long and the apples were sold at the old station."]
    docs = docs_of(texts)
    found = templates.find_leaks(docs.selectExpr("doc_id as id", "text"), benchmark).collect()
    assert {r.id: r.changed for r in found if r.share == 1.0} == {0: False, 1: True}
    kept = {r.doc_id for r in templates.drop_leaks(docs, benchmark).collect()}
    assert {3, 4, 6} <= kept and not kept & {0, 1}


def test_all_documents_that_hold_an_item_are_listed(spark, docs_of, folder_of):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(400)]
    passage = lambda n: " ".join(rng.choices(words, k=n))
    items = [passage(rng.randint(3, 40)) for _ in range(40)]
    texts = [" ".join([passage(30), *rng.sample(items, rng.randint(0, 3)), passage(30)]) for _ in range(150)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = templates.benchmark_leaks(spark, folder_of(documents=docs_of(texts), benchmark=benchmark))
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {
        (d, i, False) for d, text in enumerate(texts) for i, item in enumerate(items) if item in text}


def leaks(spark, docs_of, item, texts):
    """The places of the texts that hold the item."""
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    found = templates.find_leaks(docs_of(texts).selectExpr("doc_id as id", "text"), benchmark)
    return sorted(r.id for r in found.collect())


def test_items_with_added_words_or_longer_values_are_found(spark, docs_of):
    item = "the long trip to New York took 1,200 minutes and the old train left the station late"
    texts = [item.replace("took", "really took"), item.replace("New York", "Rome").replace("1,200", "950"),
             f"{item.replace('New York', 'Rome')} {item.replace('New York', 'Oslo')}", item[:30]]
    assert leaks(spark, docs_of, item, texts) == [0, 1, 2]


def test_items_in_another_case_are_found(spark, docs_of):
    item = f"{ITEM} Élodie's straße"
    assert leaks(spark, docs_of, item, [item.upper(), item.lower(), "THE TRIP WAS LONG"]) == [0, 1]
    accented = "été où élève à Orléans près forêt déjà"
    assert leaks(spark, docs_of, accented, [accented.upper()]) == [0]


def test_one_value_replaced_otherwise_does_not_hide_an_item(spark, docs_of):
    item = f"{ITEM} The old man saw 12 more trains and then the long day was over for all of them."
    texts = [item.replace("Alice", "Maria", 1), item.replace("12", "13", 1), item.replace("The", "This")]
    assert leaks(spark, docs_of, item, texts) == [0, 1, 2]


def test_short_items_are_found_by_all_their_words(spark, docs_of):
    texts = ["Quiz: what is the capital of France? Paris.", "Paris is the capital of France", "What is the capital?"]
    assert leaks(spark, docs_of, "What is the capital of France?", texts) == [0]
    item = "New York City has 1,200 parks and 35 old stations"
    assert leaks(spark, docs_of, item, ["Rome has 950 parks and 7 old stations", "Rome has 7 old stations"]) == [0]


def test_decontamination_without_items_or_documents(spark, docs_of):
    none = spark.createDataFrame([], "item_id int, text string")
    assert templates.drop_leaks(docs_of([ITEM]), none).count() == 1
    some = spark.createDataFrame([(1, ITEM)], "item_id int, text string")
    assert templates.drop_leaks(docs_of([]), some).count() == 0
