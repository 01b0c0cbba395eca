"""Token counts under a unigram model, without encoding every document.

Words repeat and share their beginnings. Each Python process keeps a trie of the distinct words it has met. A
node holds the best score of any segmentation that ends there and the number of tokens in it, so a
prefix shared by many words is scored once; a document's count is the sum over its words.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.batches import add_columns
from tripmart.llm.pieces import BPE, MARK, NORMAL, USER_DEFINED, WORD, PieceModel, read_file, read_model

LONG_WORD = 200  # characters; longer words share no beginnings worth keeping


def unigram_scores(model: PieceModel) -> dict[str, float]:
    """Log probability of every text piece.

    A unigram model states them. A BPE model only ranks its pieces by frequency; Zipf's law then gives
    the piece of rank r a probability in proportion to 1 / r.
    """
    text = [(p, s) for p, s, k in zip(model.pieces, model.scores, model.kinds, strict=True) if k in (NORMAL, USER_DEFINED)]
    if model.algorithm != BPE:
        return dict(text)
    ranked = [p for p, _ in sorted(text, key=lambda x: -x[1])]
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {p: -math.log(r) - total for r, p in enumerate(ranked, 1)}


class PrefixTrie:
    """Distinct words with the token count of their best segmentation.

    A character that no piece covers costs ``unknown`` and counts as its UTF-8 bytes, as byte fallback
    does. Of segmentations with equal scores, the one whose last piece is longest wins.
    """

    def __init__(self, scores: dict[str, float], max_nodes: int = 500_000) -> None:
        self.scores = scores
        self.tails = {piece[i:] for piece in scores for i in range(len(piece))}
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.max_nodes = max_nodes
        self._clear()

    def _clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best = [0.0]
        self.tokens = [0]
        self.terminal: dict[str, int] = {}

    def _extend(self, word: str, end: int, path: list[int], best: list[float], tokens: list[int]) -> tuple[float, int]:
        """Best score and token count of ``word[:end]``; ``path[i]`` is where those of ``word[:i]`` are."""
        before = path[end - 1]
        char = word[end - 1]
        if char in self.scores:
            top, n = best[before] + self.scores[char], tokens[before] + 1
        else:
            top, n = best[before] + self.unknown, tokens[before] + len(char.encode("utf-8", "surrogatepass"))
        for start in range(end - 2, -1, -1):
            piece = word[start:end]
            if piece not in self.tails:  # nor does any longer piece end here
                break
            score = self.scores.get(piece)
            if score is not None and best[path[start]] + score >= top:
                top, n = best[path[start]] + score, tokens[path[start]] + 1
        return top, n

    def count(self, word: str) -> int:
        """Tokens of ``word``; only what follows its longest known prefix is scored."""
        if (known := self.terminal.get(word)) is not None:
            return known
        if len(word) > LONG_WORD:
            path, best, tokens = range(len(word) + 1), [0.0], [0]
            for end in path[1:]:
                top, n = self._extend(word, end, path, best, tokens)
                best.append(top)
                tokens.append(n)
            return tokens[-1]
        if len(self.best) > self.max_nodes:  # memory stays bounded; counts do not depend on it
            self._clear()
        path = [0]
        for end, char in enumerate(word, 1):
            node = self.children.get((path[-1], char))
            if node is None:
                top, n = self._extend(word, end, path, self.best, self.tokens)
                node = self.children[path[-1], char] = len(self.best)
                self.best.append(top)
                self.tokens.append(n)
            path.append(node)
        self.terminal[word] = self.tokens[node]
        return self.tokens[node]


@functools.lru_cache(maxsize=1)
def _trie(data: bytes, max_nodes: int) -> PrefixTrie:
    """The trie of this Python process: later tasks find the words of earlier ones."""
    return PrefixTrie({p.replace(MARK, " "): s for p, s in unigram_scores(read_model(data)).items()}, max_nodes)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", keep: list[str] | None = None,
                 max_nodes: int = 500_000) -> DataFrame:
    """Number of unigram tokens of every whole text.

    Adds ``n_tokens bigint`` and ``n_words bigint`` (words start at blanks) to ``docs``, or to its columns
    ``keep``; input columns of those names are replaced. Null and empty texts have 0 of both.
    """
    data = read_file(docs, model_path)

    def compute() -> Callable[[list], list[pa.Array]]:
        trie = _trie(data, max_nodes)

        def columns(texts: list) -> list[pa.Array]:
            split = [WORD.findall(" " + t) if t else [] for t in texts]
            counts = {w: trie.count(w) for w in set().union(*split)}
            return [pa.array([sum(map(counts.__getitem__, words)) for words in split], pa.int64()),
                    pa.array([len(words) for words in split], pa.int64())]

        return columns

    return add_columns(docs, "n_tokens bigint, n_words bigint", compute, text, keep)
