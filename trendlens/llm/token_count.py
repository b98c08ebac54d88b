"""Token counts of whole texts for sentencepiece BPE vocabularies, without making ids.

A text starts as one symbol per character. A heap holds the adjacent pairs
that form a piece of the vocabulary, best first; popping one joins two
neighbours of a linked list. Each merge leaves one symbol fewer, so the
count is the number of initial symbols less the number of merges.

White space only ever starts a piece, so a text falls into words that merge
independently, and a word's count is kept for when it comes again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the vocabulary
KEPT_WORDS = 500_000
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class WordCounts(dict):
    """Tokens per word, worked out when a word is first asked for; holds KEPT_WORDS words at most."""

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        if not any(map(model.is_byte, ids)):
            raise ValueError(f"{model_file} has no byte pieces, which unknown characters need")
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in normal}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.rank):
            raise ValueError(f"{model_file} has pieces that span words")

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = n = self._merged(word)
        return n

    def _merged(self, word: str) -> int:
        rank, n = self.rank, len(word)
        parts, after, before = list(word), list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [(rank[p], i, p) for i in range(n - 1) if (p := word[i:i + 2]) in rank]
        heapify(pairs)
        merges = 0
        while pairs:
            _, i, piece = heappop(pairs)
            j = after[i]
            # A pair is stale once either side has merged with another neighbour.
            if not parts[i] or j >= n or parts[i] + parts[j] != piece:
                continue
            parts[i], parts[j] = piece, ""
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := piece + parts[k]) in rank:
                    heappush(pairs, (rank[p], i, p))
            if (h := before[i]) >= 0 and (p := parts[h] + piece) in rank:
                heappush(pairs, (rank[p], h, p))
        # A character that no piece holds is written as its UTF-8 bytes.
        as_bytes = sum(len(c.encode()) - 1 for c in parts if len(c) == 1 and c not in rank)
        return n - merges + as_bytes

    def text(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return sum(map(self.__getitem__, _WORD.findall(SPACE + text.replace(" ", SPACE))))
        return sum(map(self.__getitem__, (SPACE + text.replace(" ", " " + SPACE)).split(" ")))


_loaded: dict[str, WordCounts] = {}


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per row of `docs`.

    n_tokens is what the sentencepiece library gives for the whole text with
    `model_file`, without begin or end tokens; special strings inside a text
    count as text. The model must have byte pieces and leave texts as they
    are (no normalization). Null texts count as empty. `model_file` must
    exist on every worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _loaded.get(model_file) or _loaded.setdefault(model_file, WordCounts(model_file))
        for batch in batches:
            n = np.fromiter((counts.text(t.as_py()) for t in batch.column(2)), dtype=np.int64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("bigint").alias("n_bytes"),
                       text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
