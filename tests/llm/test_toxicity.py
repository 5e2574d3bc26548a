"""Check the lexicon automaton against edit distances, and the model on held-out texts. All insults are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest

from pollbook.llm.lexicon import NO_MATCH, LexiconAutomaton, Term
from pollbook.llm.queries import toxicity_scores
from pollbook.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    build_seed_model,
    train_toxicity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, generate_text


def edit_distance(term, word):
    row = list(range(len(word) + 1))
    for term_char in term.spelling:
        previous_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[i + 1] + 1,
                    previous_row[i] + (term_char != word_char),
                )
            )
    return min(row) if term.is_stem else row[-1]


def scores(spark, model, *texts):
    return [
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def train_test_model(spark, clean_texts, toxic_texts):
    texts = [*clean_texts, *toxic_texts]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id >= len(clean_texts))) for doc_id in range(len(texts))],
    )
    return train_toxicity(documents(spark, enumerate(texts)), labels_df)


def test_automaton_finds_nearest_term_within_max_edit_distance():
    rng = random.Random(0)

    def random_word(alphabet, min_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, 8)))

    terms = [
        Term(random_word("abcdé", 4), rng.random() < 0.3, rng.randrange(3))
        for _ in range(25)
    ]
    words = [random_word("abcdé\U0001f600", 0) for _ in range(1500)]
    candidates = [
        [
            (distance, i)
            for i, term in enumerate(terms)
            if (distance := edit_distance(term, word)) <= term.edits
        ]
        for word in words
    ]
    term_indices, edits = LexiconAutomaton(terms).match(pa.array(words))
    assert list(zip(edits, term_indices, strict=True)) == [
        min(matches, default=(0, NO_MATCH)) for matches in candidates
    ]


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You are an IDIOT!",
        "you stup1d,id*ot",
        'He said "fine". Well, whatever, stupid moron. "Fine."',
    ]
    harmless = [
        'The troll wrote "you stupid idiot" and was banned.',
        "The word 'moron' is Greek.",
        "You are kind.",
    ]
    assert min(scores(spark, build_seed_model(), *abusive)) > 0.7
    assert max(scores(spark, build_seed_model(), *harmless)) < 0.1


def test_context_does_not_leak_across_documents(spark):
    docs_df = documents(spark, enumerate(['you said "', "stupid moron", '" you']))
    docs_df = docs_df.coalesce(1).sortWithinPartitions("doc_id")
    assert (
        score_toxicity(docs_df, build_seed_model()).collect()[1].score
        == scores(spark, build_seed_model(), "stupid moron")[0]
    )


def test_training_learns_terms_stems_and_lookalikes_but_not_words_from_duplicated_text(
    spark,
):
    def make_toxic_text(seed):
        return f"{generate_text(seed, 30)} zworgle quixv{'aeiou'[seed % 5]}{'xyz'[seed % 3]} zworgle"

    clean_texts = [
        f"{generate_text(seed, 30)} idiom loser" for seed in range(1000, 1400)
    ]
    duplicated_texts = [
        f"harmless bystander words zworgle quixvax idiot {i}" for i in range(30)
    ]
    texts = [
        *clean_texts,
        *map(make_toxic_text, range(40)),
        *duplicated_texts,
        *(f"{generate_text(seed, 9)} idiot idiot" for seed in range(20)),
    ]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id >= len(clean_texts))) for doc_id in range(len(texts))],
    )
    model = train_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert (
        min(
            scores(
                spark, model, make_toxic_text(77), "zw0rgle zworgl", "quixvolon quixvy"
            )
        )
        > 0.7
    )
    assert (
        max(
            scores(
                spark,
                model,
                generate_text(5000, 30),
                "idiom idiom",
                "loser loser",
                "harmless bystander words",
            )
        )
        < 0.1
    )


def test_near_duplicates_making_up_a_third_of_labels_count_once(spark):
    long_text = generate_text(7000, 2500)

    def make_near_duplicate(seed):
        words = long_text.split()
        rng = random.Random(seed)
        for position in rng.sample(range(len(words)), 25):
            words[position] = f"edit{seed}x{position}"
        return f"{' '.join(words)} quixvax"

    clean_texts = [generate_text(seed, 30) for seed in range(1000, 1360)]
    toxic_texts = [f"{generate_text(seed, 30)} zworgle zworgle" for seed in range(40)]
    model = train_test_model(
        spark, clean_texts, [*toxic_texts, *map(make_near_duplicate, range(200))]
    )
    assert [
        term.spelling for term in model.terms if term not in build_seed_model().terms
    ] == ["zworgle"]
    assert model.weights == pytest.approx(
        train_test_model(
            spark, clean_texts, [*toxic_texts, make_near_duplicate(0)]
        ).weights,
        abs=1e-4,
    )
    abusive_score, harmless_score = scores(
        spark, model, f"{generate_text(77, 30)} zworgle zworgle", long_text
    )
    assert abusive_score > 0.7 and harmless_score < 0.1


def test_learns_all_terms_with_enough_support_regardless_of_lexicon_size(spark):
    insults = ["".join(letters) + "zq" for letters in product("bcdfghjkl", repeat=4)][
        :4200
    ]
    clean_texts = [generate_text(seed, 1000) for seed in range(10_000, 10_400)]
    toxic_texts = [
        " ".join([generate_text(i, 1), *insults[i % 1400 :: 1400], str(i)])
        for i in range(9800)
    ]
    assert set(insults) <= {
        term.spelling
        for term in train_test_model(spark, clean_texts, toxic_texts).terms
    }


def test_flags_misspelled_term_despite_many_harmless_lookalikes(spark):
    lookalikes = [
        template.format(letter)
        for template in ("zworgl{}", "{}worgle")
        for letter in "abcdfghijklmnopqrstu"
    ]
    clean_texts = [
        f"{generate_text(1000 + i, 30)} {word}"
        for i, word in enumerate([*lookalikes, *[""] * 360])
    ]
    model = train_test_model(
        spark,
        clean_texts,
        [f"{generate_text(seed, 30)} zworgle zworgle" for seed in range(40)],
    )
    assert set(lookalikes) <= set(model.lookalikes)
    misspelled_score, harmless_score = scores(
        spark, model, "zw0rgle zwrgle", " ".join(lookalikes)
    )
    assert misspelled_score > 0.7 and harmless_score < 0.1


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (9, f"{generate_text(0, 5000)} {'you idiot ' * 200}")]
    )
    model = train_toxicity(
        docs_df,
        labels(
            spark,
            [(1, 0), (2, None), (None, 1), (4, 0), (4, 0), (9, 0), (9, 1), (77, 1)],
        ),
    )
    assert collect_multiset(score_toxicity(docs_df, model), "predicted") == {
        (0,): len(EDGE_CASE_ROWS),
        (1,): 1,
    }
    assert collect_multiset(drop_toxic(docs_df, model)) == collect_multiset(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_empty_input_returns_seed_model_and_no_rows(spark):
    model = train_toxicity(documents(spark, []), labels(spark, []))
    assert model == build_seed_model()
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("scale", "least"), [(0.01, 0.7), (0.1, 0.95)])
def test_query_meets_precision_and_recall_threshold_on_held_out_labels(
    spark, sample, scale, least
):
    scored_df = toxicity_scores(spark, sample(scale)).join(
        spark.read.parquet(f"{sample(scale)}/labels.parquet"), "doc_id"
    )
    # Some low-quality sample documents are labelled toxic even though they contain no toxic words.
    confusion_matrix = collect_multiset(
        scored_df.where("held_out and (quality = 1 or toxic = 0)"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] >= least * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )
