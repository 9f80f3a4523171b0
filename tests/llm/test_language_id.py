"""Tests for error-correcting output codes and for language identification on held-out texts."""

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.arrays import RaggedArray
from storepulse.llm.documents import DOCUMENTS
from storepulse.llm.language_id import fit_language_id, identify_languages
from storepulse.llm.output_codes import (
    SPARSE_ENTRY_DTYPE,
    OutputCodeClassifier,
    generate_codewords,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

# Syllables for each synthetic language.
LANGUAGES = {
    "aa": "ba ke li mo nu".split(),
    "bb": "sch ung ei ach ö".split(),
    "cc": "ción os ue ll ñ".split(),
    "dd": "да не то жи ру".split(),
    "ee": "日 本 語 の は".split(),
    "ff": "th ing er wh ed".split(),
    "gg": "eau ou é tre qu".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 100 + list(LANGUAGES) * 10
    texts = [
        generate_text(seed, 40, LANGUAGES[lang]) for seed, lang in enumerate(langs)
    ]
    edge_case_langs = ["aa", "aa", "aa"] + [None] * (len(EDGE_CASE_TEXTS) - 3)
    return fit_language_id(
        with_conflicting_columns(
            documents(spark, texts + EDGE_CASE_TEXTS, langs=langs + edge_case_langs)
        )
    )


@pytest.mark.parametrize("classes", [4, 5, 7, 40])
def test_decoding_corrects_single_bit_errors(classes):
    codewords = generate_codewords(classes)
    num_bits = codewords.shape[1]
    flipped = (codewords[:, None] * (1 - 2 * np.eye(num_bits))).reshape(-1, num_bits)
    entries = np.array(
        [(bit, value) for row in flipped for bit, value in enumerate(row)],
        SPARSE_ENTRY_DTYPE,
    )
    classifier = OutputCodeClassifier(
        codewords, np.eye(num_bits), np.full(codewords.shape, 1 / num_bits)
    )
    decoded = classifier.probabilities(
        RaggedArray.from_lengths(entries, [num_bits] * len(flipped))
    ).argmax(axis=1)
    assert decoded.tolist() == np.repeat(np.arange(classes), num_bits).tolist()


def test_identifies_unseen_texts_of_any_length(spark, model):
    cases = [(lang, num_words) for lang in LANGUAGES for num_words in (3, 30, 20_000)]
    texts = [
        generate_text("new", num_words, LANGUAGES[lang]).upper()
        for lang, num_words in cases
    ]
    predictions = index_by_doc_id(identify_languages(documents(spark, texts), model))
    assert [predictions[doc_id].lang_pred for doc_id in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert not any(
        predictions[doc_id].ambiguous
        for doc_id, (_, num_words) in enumerate(cases)
        if num_words > 3
    )


def test_uses_full_text_and_marks_unknown_script_ambiguous(spark, model):
    texts = [
        f"{generate_text(1, 500, LANGUAGES['aa'])} {generate_text(2, 5000, LANGUAGES['cc'])}",
        "αβγδεζηθ",
    ]
    predictions = index_by_doc_id(identify_languages(documents(spark, texts), model))
    assert (
        predictions[0].lang_pred == "cc"
        and predictions[1].ambiguous
        and predictions[1].lang_pred in LANGUAGES
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, [None, "", " ", "1234 ?! ²", "😀"], ids=[None, 1, 1, 1, 1])
    predictions = identify_languages(with_conflicting_columns(docs), model)
    assert collect_rows(predictions) == {
        (None, "und", 0.0, True): 1,
        (1, "und", 0.0, True): 4,
    }


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0.0)), (["aa"], ("aa", 1.0))]
)
def test_fewer_than_two_languages(spark, known, expected):
    model = fit_language_id(documents(spark, ["some words"] * len(known), langs=known))
    assert collect_rows(
        identify_languages(documents(spark, ["text"]), model), "lang_pred", "score"
    ) == {expected: 1}
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    held_out = (
        queries.languages(spark, sample_dir)
        .where("held_out")
        .join(DOCUMENTS.read(spark, sample_dir), "doc_id")
    )
    assert (
        np.mean(
            [
                row.lang == row.lang_pred
                for row in held_out.select("lang", "lang_pred").collect()
            ]
        )
        > 0.98
    )
