"""How many tokens a unigram tokenizer makes of each document, without writing the tokens.

The best split of a word into vocabulary pieces is found by running scores from
its start. Scores of a prefix do not depend on what follows, so words are put in
a trie and each shared prefix is scored once; the node where a word ends keeps
its number of tokens. Every worker grows its own trie, starts afresh when
it reaches its largest size, and needs no shuffle.
"""

from __future__ import annotations

import math
import os
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = "▁"
MAX_NODES = 1_000_000


def read_vocabulary(path: str) -> dict[str, float]:
    """Scores of the pieces: log-probabilities that fall with the rank, as word frequencies do (Zipf's law)."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, 2)}


class ScoreTrie:
    """Token counts of words; a character outside the vocabulary counts one token for each UTF-8 byte.

    A word's trailing punctuation is a pre-token of its own, as no piece of letters ends in punctuation.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.byte_score = min(scores.values(), default=0.0) - 1
        sizes: dict[str, set[int]] = {}
        for piece in scores:
            sizes.setdefault(piece[-2:], set()).add(len(piece))
        self.sizes = {ending: tuple(sorted(x)) for ending, x in sizes.items()}
        self._restart()

    def _restart(self) -> None:
        self.next: dict[int, int] = {}
        self.best, self.tokens = [0.0], [0]
        self.ends: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Tokens of one word, which a space precedes."""
        known = self.ends.get(word)
        if known is None:
            if len(self.best) > MAX_NODES:
                self._restart()
            text = word.decode("utf-8", "replace")
            body = text.rstrip(string.punctuation)
            known = self._insert(SPACE + body)
            known += self._insert(text[len(body):]) if len(body) < len(text) else 0
            self.ends[word] = known
        return known

    def _insert(self, text: str) -> int:
        path, at, nodes = [0], 0, self.next
        for end, letter in enumerate(text, 1):
            key = at << 21 | ord(letter)
            at = nodes.get(key, 0)
            if not at:
                at = nodes[key] = len(self.best)
                self._score(text, end, path)
            path.append(at)
        return self.tokens[at]

    def _score(self, text: str, end: int, path: list[int]) -> None:
        """Append the best score and token count of the prefix that ends at `end`."""
        n_bytes = len(text[end - 1].encode("utf-8", "replace"))
        best, tokens = self.best[path[-1]] + n_bytes * self.byte_score, self.tokens[path[-1]] + n_bytes
        for size in (1, *self.sizes.get(text[max(end - 2, 0): end], ())):
            if size <= end and (score := self.scores.get(text[end - size: end])) is not None:
                before = path[end - size]
                if self.best[before] + score > best:
                    best, tokens = self.best[before] + score, self.tokens[before] + 1
        self.best.append(best)
        self.tokens.append(tokens)


_tries: dict[str, ScoreTrie] = {}


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row; null and empty texts have none."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _tries[path] = _tries.get(path) or ScoreTrie(shared.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1).cast(pa.binary()):
                own = (text.as_py() or b"").split()
                words.append(len(own))
                tokens.append(sum(map(trie.count, own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")
