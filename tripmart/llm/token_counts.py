"""Token counts under a unigram vocabulary, scored once for every shared prefix of the pre-tokens."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Longer pre-tokens, such as paragraphs written without spaces, rarely recur.
LONGEST_HELD = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Log-probabilities of pieces.  A character outside every piece costs ``unknown`` and its UTF-8 bytes in tokens."""

    scores: dict[str, float]
    unknown: float

    @classmethod
    def from_ranks(cls, path: str) -> UnigramVocabulary:
        """The pieces of a SentencePiece file, the most frequent first, with probabilities by Zipf's law over their ranks."""
        held = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: held.is_control(i) or held.is_unknown(i) or held.is_byte(i)
        pieces = [held.id_to_piece(i) for i in range(held.vocab_size()) if not special(i)]
        total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
        scores = {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}
        return cls(scores, min(scores.values()) - 10)


class PrefixScores:
    """Token counts of pre-tokens, from a walk through their trie.

    New pre-tokens are taken in order, which visits their trie depth first.  The best
    score of every prefix on the open branch is held, so a prefix that many
    pre-tokens share is scored once; each pre-token's count is stored at its end.
    Up to ``held`` counts of pre-tokens of at most ``LONGEST_HELD`` characters are kept from one call
    to the next, and those of longer ones until the next call, which bounds the memory.
    """

    def __init__(self, vocabulary: UnigramVocabulary, held: int = 500_000):
        self._scores, self._unknown = vocabulary.scores, vocabulary.unknown
        self._longest = max(map(len, self._scores), default=1)
        self._held = held
        self.counts: dict[str, int] = {}
        self._passing: list[str] = []

    def learn(self, words: Iterable[str]) -> None:
        scores, unknown, longest = self._scores, self._unknown, self._longest
        words = set(words)
        for word in self._passing:
            self.counts.pop(word, None)
        self._passing = [word for word in words if len(word) > LONGEST_HELD]
        if len(self.counts) + len(words - self.counts.keys()) > self._held:
            self.counts.clear()
        before, best = "", [(0.0, 0)]  # for each prefix: its score, and minus its number of tokens
        for word in sorted(words - self.counts.keys()):
            branch = SPACE + word
            del best[len(commonprefix((before, branch))) + 1 :]
            for end in range(len(best), len(branch) + 1):
                score, tokens = best[end - 1]
                top = (score + unknown, tokens - len(branch[end - 1].encode()))
                for start in range(max(0, end - longest), end):
                    if (own := scores.get(branch[start:end])) is not None:
                        score, tokens = best[start]
                        top = max(top, (score + own, tokens - 1))
                best.append(top)
            self.counts[word] = -best[-1][1]
            before = branch


@lru_cache(maxsize=1)
def _prefixes(path: str) -> PrefixScores:
    return PrefixScores(UnigramVocabulary.from_ranks(path))


def token_counts(text: Column, vocabulary: str) -> Column:
    """A struct of ``n_words`` (pre-tokens) and ``n_tokens`` of each text under a SentencePiece file's pieces.

    Pre-tokens are runs without white space, each with a leading space mark.  Their
    most probable segmentation counts, the one with fewest tokens among equals.
    Null, empty and blank texts have no tokens.
    """

    def of(texts: pa.Array) -> pa.Array:
        trie, words, tokens = _prefixes(vocabulary), [], []
        for low in range(0, len(texts), 1000):
            split = [(x or "").split() for x in texts.slice(low, 1000).to_pylist()]
            trie.learn(chain.from_iterable(split))
            words += map(len, split)
            tokens += [sum(map(trie.counts.__getitem__, x)) for x in split]
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_words", "n_tokens"])

    return F.arrow_udf(of, "n_words bigint, n_tokens bigint")(text)
