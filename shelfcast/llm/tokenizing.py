"""Token ids of many texts at once, encoding each distinct word only once where the tokenizer allows it."""

import os
import string
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.arrays import segment_sums, text_slices, to_list_array
from shelfcast.llm.words import utf8_bytes

# Whether a character that starts with this byte is certainly no white space. The four bytes
# lead the UTF-8 forms of all white space beyond ASCII.
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])
_WORDS_PER_LINE = 32
_BATCH_BYTES = 2**14


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte and the end, whether it is a space that leads a word of the same string."""
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_BYTE[data[1:]]
    starts[offsets - 1] = False
    return starts


def _pretokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut into words, without copying them, and how many each has. Signs after letters are cut off."""
    data, offsets = utf8_bytes(texts)
    is_cut = _word_start_mask(data, offsets)
    signs = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    is_cut[signs[_IS_LETTER[data[signs]]] + 1] = is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return _strings_from_buffers(data, cuts), np.diff(np.searchsorted(cuts, offsets))


class BatchEncoder:
    """A ``tokenizers`` tokenizer that adds no special tokens, and takes their spelling in a text as plain text."""

    def __init__(self, definition: str) -> None:
        # A task has one core; a thread for each core of the machine would only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splitter = self.tokenizer.pre_tokenizer
        # Plain byte-level tokenizers always split before a space that leads a word, and after its letters.
        self.splits_at_words = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and self.tokenizer.normalizer is None
            and all(
                token.special
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def _encode_whole(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for rows in text_slices(texts, _BATCH_BYTES):
            encoded = self.tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(text.ids for text in encoded), np.uint32
                )
            )
            lengths += map(len, encoded)
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word. Words go in by the line, which is faster, and are told apart by their bytes."""
        data, offsets = utf8_bytes(words)
        breaks = ~_word_start_mask(data, offsets)[offsets]
        breaks[::_WORDS_PER_LINE] = True
        ids, _ = self._encode_whole(_strings_from_buffers(data, offsets[breaks]))
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets, side="right")
            ),
        )

    def encode(
        self, chunks: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one chunk of texts at a time: all their ids in a row, and how many each has. A null text has none.

        The chunks share the work on their distinct words.
        """
        chunks = [texts.fill_null("").cast(pa.string()) for texts in chunks]
        if not self.splits_at_words:
            yield from map(self._encode_whole, chunks)
            return
        split = [_pretokenize(texts) for texts in chunks]
        coded = (
            pa.chunked_array([words for words, _ in split], pa.string())
            .dictionary_encode()
            .combine_chunks()
        )
        word_ids = self._encode_words(coded.dictionary)
        done = 0
        for words, counts in split:
            ids = word_ids.take(coded.indices.slice(done, len(words)))
            done += len(words)
            yield ids.flatten().to_numpy(), segment_sums(
                ids.value_lengths().to_numpy(), counts
            ).astype(np.int64)
