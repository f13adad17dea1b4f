"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed character
n-grams of the full text. The SVM for two similar languages is trained on only those two, so its
margin depends entirely on the features that distinguish them. Each SVM is trained in a separate task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fishladder.llm.batches import to_list_array, to_struct_array, make_text_udf
from fishladder.llm.letters import extract_letters
from fishladder.scratch import collect_bounded, create_small_df

UNDETERMINED = "und"

# ISO 639-1 codes by branch of their language family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}
# Each unlisted language forms its own family. Above this limit they are grouped into shared families, so
# the number of SVMs for n languages grows as O(n^(4/3)) instead of O(n^2).
MAX_SINGLETON_FAMILIES = 16

FEATURE_BITS = 13
NGRAM_LENGTHS = (1, 2, 3)
# The SVM's C parameter: the weight of the squared hinge loss relative to the regularization term.
SVM_COST = 1.0
# Sigmoid slope that maps SVM output to a confidence: 0.5 at the decision boundary, 0.98 at the margin.
CONFIDENCE_SLOPE = 4.0
# Texts that score below this usually mix languages or contain only a few letters.
MIN_SCORE = 0.65


class BinaryProblem(NamedTuple):
    """The languages in an SVM's positive class (``ones``) and negative class (``others``)."""

    ones: tuple[str, ...]
    others: tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, and the SVM weights for each binary problem (bias last)."""

    families: Sequence[tuple[str, ...]]
    machines: Mapping[BinaryProblem, np.ndarray]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language, scored as the product of the family and language confidences."""
        features = _ngram_features(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            family_ids, family_scores = self._tournament(features, self.families)
            family_ids[~features[:, :-1].any(axis=1)] = -1
            for index, family in enumerate(self.families):
                rows = np.flatnonzero(family_ids == index)
                lang_ids, lang_scores = self._tournament(
                    features[rows], [(language,) for language in family]
                )
                languages[rows], scores[rows] = (
                    np.array(family, object)[lang_ids],
                    lang_scores * family_scores[rows],
                )
        return to_struct_array(lang_pred=pa.array(languages, pa.string()), score=scores)

    def _tournament(
        self, features: np.ndarray, classes: Sequence[tuple[str, ...]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class by one-vs-one voting, and its lowest pairwise confidence, which also breaks ties."""
        margins = np.full((len(features), len(classes), len(classes)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            margins[:, i, j] = np.einsum(
                "ij,j->i",
                features,
                self.machines[BinaryProblem(classes[i], classes[j])],
            )
            margins[:, j, i] = -margins[:, i, j]
        confidences = (1 + np.tanh(CONFIDENCE_SLOPE / 2 * margins.min(axis=2))) / 2
        class_ids = ((margins > 0).sum(axis=2) + confidences / 2).argmax(axis=1)
        return class_ids, confidences[np.arange(len(features)), class_ids]


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 3000,
    max_languages: int = 8000,
    families: Mapping[str, Iterable[str]] = FAMILIES,
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    Rows with no label, the label ``und``, or no letters are ignored. Rows are deduplicated by text
    and label. If no training data remains, the model predicts ``und`` for every text.

    Args:
        max_examples: Maximum number of full texts per class used to fit each SVM, sampled by hash.
        max_languages: Maximum number of distinct labels; exceeding it raises ``ValueError``. The default is above
            the number of ISO 639-3 languages, so exceeding it means the column holds something else.
        families: Language codes by family. A label such as ``pt-BR`` belongs to the same family as ``pt``.
    """
    spark = docs.sparkSession
    labelled = docs.select("text", "lang").where(
        (F.col("lang") != UNDETERMINED) & has_letter()
    )
    labelled = labelled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text", "lang"), 1)
    )
    lang_counts = labelled.groupBy("lang").agg(F.approx_count_distinct("draw"))
    n_texts = dict(
        collect_bounded(
            lang_counts,
            max_languages,
            "languages; raise max_languages if they are real",
        )
    )
    family_groups = _group_by_family(n_texts, families)
    problems = [BinaryProblem(*pair) for pair in combinations(family_groups, 2)]
    problems += [
        BinaryProblem((pos,), (neg,))
        for family in family_groups
        for pos, neg in combinations(family, 2)
    ]
    if not problems:
        return LanguageModel(family_groups, {})

    sample_rates = create_small_df(
        spark,
        [(lang, max_examples / n) for lang, n in n_texts.items()],
        "lang string, rate double",
    )
    sampled = labelled.join(F.broadcast(sample_rates), "lang").where(
        F.col("draw") / 2.0**63 < F.col("rate")
    )
    features_udf = make_text_udf(
        _sparse_features, "columns array<int>, values array<float>"
    )
    examples = sampled.dropDuplicates(["draw"]).select(
        "lang", "draw", features_udf("text").alias("features")
    )
    class_labels = [
        (lang, problem_id, sign)
        for problem_id, problem in enumerate(problems)
        for class_langs, sign in zip(problem, (1, -1), strict=True)
        for lang in class_langs
    ]
    fitted = (
        examples.join(
            F.broadcast(
                create_small_df(
                    spark, class_labels, "lang string, contest int, sign int"
                )
            ),
            "lang",
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("contest", "sign").orderBy("draw")),
        )
        .where(F.col("place") <= max_examples)
        .select("contest", "sign", "draw", "features.*")
        .groupBy("contest")
        .applyInArrow(_fit_linear_svm, "contest int, weights binary")
    )
    svm_weights = {
        problems[problem_id]: np.frombuffer(weights, np.float32)
        for problem_id, weights in fitted.collect()
    }
    return LanguageModel(family_groups, svm_weights)


def has_letter() -> Column:
    """Return whether ``text`` contains a letter, which language identification requires."""
    return F.col("text").rlike(r"\p{L}")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to each row, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0. Exact ties resolve to the first
    language in alphabetical order.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents that :func:`identify_language` identifies with at least ``min_score``, adding no columns."""
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.where(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    weights_bc = spark.sparkContext.broadcast(
        {tuple(problem): weights for problem, weights in model.machines.items()}
    )
    families = model.families

    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(families, weights_bc.value).predict(texts)

    return make_text_udf(predict, "lang_pred string, score double")("text")


def _group_by_family(
    languages: Iterable[str], families: Mapping[str, Iterable[str]]
) -> list[tuple[str, ...]]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    codes = {
        language: re.split("[-_]", language.lower())[0]
        for language in sorted(languages)
    }
    unlisted = sorted(set(codes.values()) - family_by_code.keys())
    n_buckets = max(MAX_SINGLETON_FAMILIES, round(len(unlisted) ** (2 / 3)))
    family_by_code |= {
        code: f"unlisted {index % n_buckets}" for index, code in enumerate(unlisted)
    }
    grouped: dict[str, list[str]] = {}
    for language, code in codes.items():
        grouped.setdefault(family_by_code[code], []).append(language)
    return [tuple(members) for members in grouped.values()]


def _ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative n-gram frequencies (unit L2 norm), then a bias feature of 1."""
    letters = extract_letters(pc.utf8_lower(texts).to_pylist())
    features = np.zeros((len(texts), (1 << FEATURE_BITS) + 1))
    for length in NGRAM_LENGTHS:
        text_indices, ngram_hashes = letters.hashed_grams(length, FEATURE_BITS)
        np.add.at(
            features.reshape(-1), text_indices * features.shape[1] + ngram_hashes, 1.0
        )
    totals = features.sum(axis=1, keepdims=True)
    # A text without letters has a single n-gram: its boundary marker.
    features = np.sqrt(features * ((totals > 1) / totals), dtype=np.float32)
    features[:, -1] = 1
    return features


def _sparse_features(texts: pa.Array) -> pa.Array:
    features = _ngram_features(texts)
    rows, columns = np.nonzero(features)
    values = features[rows, columns]
    return to_struct_array(
        columns=to_list_array(rows, columns.astype(np.int32), len(texts)),
        values=to_list_array(rows, values, len(texts)),
    )


def _fit_linear_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008).

    The dual is strongly convex, so the solver converges at a linear rate for any training data.
    """
    order = np.argsort(examples["draw"].to_numpy())
    signs, columns, values = (
        examples[name].to_numpy()[order] for name in ("sign", "columns", "values")
    )
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    duals = np.zeros(len(signs))
    ridge = 1 / (2 * SVM_COST)
    rng = np.random.default_rng(0)
    largest_step = np.inf
    while largest_step > 1e-3:
        largest_step = 0.0
        for row in rng.permutation(len(signs)):
            gradient = (
                signs[row] * (weights[columns[row]] @ values[row])
                - 1
                + ridge * duals[row]
            )
            step = max(-gradient / (values[row] @ values[row] + ridge), -duals[row])
            if step:
                duals[row] += step
                weights[columns[row]] += step * signs[row] * values[row]
                largest_step = max(largest_step, abs(step))
    return pa.table(
        {
            "contest": examples["contest"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )
