"""Public tokenizers as values that travel with a task, and encoding blocks of texts with them."""

import hashlib
import json
import os
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillcast.errors import InputError
from tillcast.llm.arrays import lengths_to_offsets, make_list_array
from tillcast.llm.words import to_binary_array, to_bytes_and_offsets

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# The last byte but one of every white-space character beyond ASCII, in UTF-8.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
REMEMBERED_BYTES = 6 << 20


class TextEncoder:
    """Encodes whole texts with a function from a text to its ids."""

    def __init__(self, encode_text):
        self._encode_text = encode_text

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has. A null text has none."""
        ids = [self._encode_text(text or "") for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )


class ChunkEncoder:
    """Gives the ids of a byte-level BPE tokenizer, but asks it only once about each distinct word.

    Such a tokenizer never joins a character to white space that follows it, nor a letter to punctuation. Texts can
    therefore be cut at those places, and the chunks encoded on their own.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        in_added_tokens = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._is_mark = bytes(
            chr(code) in punctuation and chr(code) not in in_added_tokens
            for code in range(256)
        )
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_new(self, chunks: pa.Array) -> pa.ListArray:
        texts = chunks.cast(pa.string()).to_pylist()
        portions = (texts[start : start + 512] for start in range(0, len(texts), 512))
        options = {"is_pretokenized": True, "add_special_tokens": False}
        encoded = (
            self._tokenizer.encode_batch_fast([portion], **options)[0].ids
            for portion in portions
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(chunks).to_numpy()),
        )
        return make_list_array(np.diff(bounds), ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has. A null text has none."""
        data, offsets = to_bytes_and_offsets(texts)
        padded = np.frombuffer(b"  " + data + b" ", np.uint8)
        byte = padded[2:]
        last = padded[1:-1]
        last_but_one = padded[:-2]
        is_cut = ((byte == ord(" ")) | (byte == ord("\n"))) & (last > ord(" "))
        after_wide = np.flatnonzero(is_cut & (last >= 0x80))
        is_cut[after_wide] = ~np.isin(last_but_one[after_wide], WIDE_SPACE_BYTES)
        after_letter = (last | 0x20) - ord("a") < 26
        is_cut[:-1] |= after_letter[:-1] & np.frombuffer(
            data.translate(self._is_mark), bool
        )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)

        known = len(self._chunks)
        numbered = pa.concat_arrays(
            [self._chunks, to_binary_array(data, cuts)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_new(numbered.dictionary[known:])]
        )
        if numbered.dictionary.nbytes <= REMEMBERED_BYTES:
            self._chunks, self._ids = numbered.dictionary, ids
        per_chunk = ids.take(numbered.indices[known:])
        return per_chunk.flatten().to_numpy(), np.diff(
            per_chunk.offsets.to_numpy()[np.searchsorted(cuts, offsets)]
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Whether a tokenizer is plain byte-level BPE, for which ``ChunkEncoder`` is exact."""
    splitter = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's library and the content of its file. Only the machine that submits the job needs the file."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in LIBRARIES:
            raise InputError(
                f"a tokenizer file must end in {' or '.join(LIBRARIES)}, got {name}"
            )
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """Changes with the vocabulary and with the version of the library that applies it."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def open(self) -> TextEncoder | ChunkEncoder:
        """An encoder that adds no special tokens, and neither pads nor truncates."""
        if self.library == "sentencepiece":
            return TextEncoder(SentencePieceProcessor(model_proto=self.content).encode)
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if _is_plain_byte_level_bpe(json.loads(self.content)):
            return ChunkEncoder(tokenizer)
        return TextEncoder(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        )
