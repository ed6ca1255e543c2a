"""Language identification in two steps: the language family, then one-versus-one machines within it."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.ngrams import NgramSpace, SparseRows, fit_linear
from tripmart.llm.toxicity import examples

#: Language families by language code; a language that is not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sk": "slavic",
}
UNKNOWN = "und"


def _duel(margins: np.ndarray, pairs: list[tuple[int, int]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most duels for each row (ties: the larger sum of margins), and its worst duel's margin."""
    votes, worst = np.zeros((len(margins), classes)), np.full((len(margins), classes), 30.0)
    for column, (a, b) in enumerate(pairs):
        margin = np.clip(margins[:, column], -30, 30)
        for own, value in ((a, margin), (b, -margin)):
            votes[:, own] += (value > 0) + value / 1e4
            worst[:, own] = np.minimum(worst[:, own], value)
    won = votes.argmax(1)
    return won, worst[np.arange(len(won)), won]


@dataclass(frozen=True)
class LanguageModel:
    """``groups``: the languages of each family.  ``duels``: for the families, then for each family's languages."""

    space: NgramSpace
    groups: list[list[str]]
    duels: list[list[tuple[int, int]]]
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` (``und`` if the text is null or has no letter) and ``score`` (0 to 1)."""
        model = self

        def of(texts: pa.Array) -> pa.Array:
            lang, score = model.classify(texts)
            return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

        # Spark would else classify once for a filter on the result and once more for its columns.
        return F.arrow_udf(of, "lang string, score double").asNondeterministic()(text)

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not self.groups:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        margins = self.space.means(texts, self.weights) + self.biases
        family, sure = _duel(margins, self.duels[0], len(self.groups))
        score, lang = 1 / (1 + np.exp(-sure)), np.full(len(texts), UNKNOWN, object)
        column = len(self.duels[0])
        for k, (own, duels) in enumerate(zip(self.groups, self.duels[1:])):
            won, sure = _duel(margins[:, column : column + len(duels)], duels, len(own))
            column += len(duels)
            here = lettered & (family == k)
            lang[here] = np.array(own, object)[won[here]]
            score[here] /= 1 + np.exp(-sure[here])
        return lang, np.where(lettered, score, 0.0)


def fit_languages(docs: DataFrame, per_language: int = 1_500, class_bytes: int = 15_000_000) -> LanguageModel:
    """Learns every non-null ``lang`` of ``docs`` from about ``per_language`` texts of up to ``class_bytes`` together.

    Each duel is a linear support vector machine over the shares of a text's
    character n-grams.  Without examples every text is ``und``.
    """
    space = NgramSpace((2, 3, 4), 16)
    found = examples(docs, docs.where("text is not null"), "lang", per_language, class_bytes)
    langs, bodies = np.array(found["lang"].to_pylist(), object), np.array(found["text"].to_pylist(), object)
    known = sorted(set(langs))
    families = sorted({FAMILIES.get(x, x) for x in known})
    groups = [[x for x in known if FAMILIES.get(x, x) == family] for family in families]
    models, duels = [], []
    for classes in [groups, *groups]:
        sides = [np.isin(langs, x if isinstance(x, list) else [x]) for x in classes]
        duels.append(list(combinations(range(len(classes)), 2)))
        for a, b in duels[-1]:
            used = sides[a] | sides[b]
            models.append(fit_linear(SparseRows.of(list(bodies[used]), space), sides[a][used], np.ones(1 << space.bits), True, 12))
    weights = np.stack([w for w, _ in models] or [np.zeros(1 << space.bits)], 1).astype(np.float32)
    return LanguageModel(space, groups, duels, weights, np.array([b for _, b in models] or [0.0]))
