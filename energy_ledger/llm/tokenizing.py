"""Token ids of whole texts, paying for each distinct word only once per batch.

Tokenizers that drop white space and never join words across it give a text
the ids of its words, one after another. Natural text repeats its words, so
encoding the distinct ones and putting their ids together gives the same ids
for a fraction of the work. Other tokenizers get the whole texts.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from energy_ledger.llm.text import split_words, take_ragged

#: Lower-case letters of ASCII and Latin-1: normalising leaves them as they are.
PLAIN = "[a-zß-öø-ÿ]+"
#: Punctuation that forms one group when it follows a plain word.
MARKS = r"[!-&(-/:-@\[-`{-~]+"
#: Words whose ids a worker keeps for later batches; beyond that it starts afresh.
KEEP = 500_000
#: Words or texts that go to the tokenizer in one call, which bounds its memory.
CALL = 20_000


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return TextEncoder(path)


class TextEncoder:
    """Encodes batches of texts to flat arrays of token ids."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        ids = lambda text: self.full.encode(text, add_special_tokens=False).ids
        self.by_word = not ids(" \t\n\r\v\f") and ids("One, two") == ids("One,") + ids("two")
        suffix = getattr(self.full.model, "end_of_word_suffix", None)
        self.plain = None
        if self.by_word and suffix and ids("Été!.,") == ids("été") + ids("!.,"):
            # Plain words need neither normalising nor splitting, only the
            # merges; the suffix of a word's last token tells words apart.
            self.plain = Tokenizer(self.full.model)
            self.plain.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
            self.ends = np.zeros(self.full.get_vocab_size() + 1, bool)
            for token, i in self.full.get_vocab().items():
                self.ends[i] = token.endswith(suffix)
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids start, with the end last."""
        if not self.by_word:
            return self._encode_each(self.full, texts)
        words = split_words(texts, lower=self.plain is not None)
        if self.plain is None:
            ids, starts = self._encode_each(self.full, words.vocabulary)
        else:
            ids, starts = self._encode_words(words.vocabulary)
        ids, starts = take_ragged(ids, starts, words.codes)
        return ids, starts[words.offsets]

    def _encode_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        apart = pc.replace_substring_regex(vocabulary, f"^({PLAIN})({MARKS})$", r"\1 \2")
        parts = split_words(apart)
        if len(self.known) + len(parts.vocabulary) > KEEP:
            self._forget()
        rows = pc.index_in(parts.vocabulary, self.known)
        new = rows.is_null()
        rows = pc.fill_null(rows, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        rows[new.to_numpy(zero_copy_only=False)] = self._learn(pc.filter(parts.vocabulary, new))
        ids, starts = take_ragged(self.ids, self.starts, rows[parts.codes])
        return ids, starts[parts.offsets]

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode words not met before and keep their ids; returns their rows among the known."""
        plain = pc.match_substring_regex(words, f"^{PLAIN}$")
        first, rest = pc.filter(words, plain), pc.filter(words, pc.invert(plain))
        bounds = np.append(np.arange(0, len(first), 200), len(first)).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(bounds, first), " ")
        ids, _ = self._encode_each(self.plain, lines)
        more, more_starts = self._encode_each(self.full, rest)
        starts = np.concatenate([np.flatnonzero(self.ends[ids]) + 1, len(ids) + more_starts[1:]])
        known = len(self.known)
        self.known = pa.concat_arrays([self.known, first, rest])
        self.starts = np.concatenate([self.starts, len(self.ids) + starts])
        self.ids = np.concatenate([self.ids, ids, more])
        plain = plain.to_numpy(zero_copy_only=False)
        return known + np.where(plain, np.cumsum(plain) - 1, len(first) + np.cumsum(~plain) - 1)

    def _encode_each(self, tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found, lengths = [np.zeros(0, np.uint32)], [0]
        for i in range(0, len(texts), CALL):
            some = texts[i : i + CALL].to_pylist()
            ids = [x.ids for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            lengths += map(len, ids)
            found.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        return np.concatenate(found), np.cumsum(lengths)


def append_id(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after each text's ids."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
