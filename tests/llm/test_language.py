"""Language identification on sentences written for the tests."""

import random

from tillcast.llm.language import (
    Identifier,
    held_out,
    keep_identified,
    learn_languages,
    predict_languages,
)

WORDS = {
    "en": "the house and garden of my friend is very old but we like to walk there with our dogs".split(),
    "de": "das haus und der garten von meinem freund ist sehr alt aber wir gehen dort gerne".split(),
    "fr": "la maison et le jardin de mon ami est très vieille mais nous aimons y marcher".split(),
}


def labelled(spark, count=240):
    rng = random.Random(4)
    rows = []
    for i in range(count):
        lang = list(WORDS)[i % 3]
        text = " ".join(rng.choices(WORDS[lang], k=rng.choice([30, 60, 900])))
        rows.append((i, text.upper() if i % 7 == 0 else text, lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    docs = labelled(spark)
    truth = {row.doc_id: row.lang for row in docs.collect()}
    unseen = [row for row in predict_languages(docs).collect() if row.held_out]
    assert len(unseen) > 30
    assert sum(row.lang_pred == truth[row.doc_id] for row in unseen) >= 0.98 * len(unseen)
    assert all(0 <= row.score <= 1 for row in unseen)


def test_held_out_documents_teach_nothing(spark):
    docs = labelled(spark)
    wrong = docs.selectExpr("doc_id", "text",
                            "if(pmod(crc32(string(doc_id)), 4) = 2, 'xx', lang) as lang")
    assert sorted(predict_languages(docs).collect()) == sorted(predict_languages(wrong).collect())
    assert docs.where(held_out(docs.doc_id)).count() < 100


def test_texts_without_letters_and_unlabelled_rows(spark):
    docs = labelled(spark).union(spark.createDataFrame(
        [(900, None, "en"), (901, "", "en"), (902, "12 !", None), (903, WORDS["de"][0] * 9, None)],
        "doc_id long, text string, lang string"))
    found = {row.doc_id: row for row in predict_languages(docs).collect()}
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (900, 901, 902)").count() == 0
    assert kept.count() >= 238
    assert predict_languages(docs.limit(0)).count() == 0


def test_whole_text_counts():
    languages = {lang: " ".join(words * 20).encode() for lang, words in WORDS.items()}
    identifier = Identifier(languages)
    start = " ".join(WORDS["en"] * 3)
    assert identifier.identify(start)[0] == "en"
    assert identifier.identify(start + " ".join(WORDS["fr"] * 200))[0] == "fr"
    assert Identifier({}).identify("text") == ("und", 0.0, False)


def test_sample_is_bounded_and_repeatable(spark):
    docs = labelled(spark, 900)
    first, second = learn_languages(docs), learn_languages(docs.repartition(7))
    assert first == second and set(first) == set(WORDS)
    assert all(len(known) <= 64 * 2001 for known in first.values())
