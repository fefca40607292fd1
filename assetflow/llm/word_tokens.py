"""Token ids of whole texts for tokenizers that lower-case and drop white space."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from assetflow.llm.token_store import PieceEncoder

#: A word of letters that lower-casing and composing of accents treat one by one.
_PLAIN = re.compile(r"[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+[ \n]*")
#: Words joined into one text for the model.
JOINED = 100


class WordEncoder(PieceEncoder):
    """A ``PieceEncoder`` for BPE models that mark the ends of words.

    Such a model encodes each word by itself, so plain words skip the tokenizer's own
    clean-up and go to the model many at a time; their ids are told apart by the end marks.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        mark = self.tokenizer.model.end_of_word_suffix
        if not mark:
            raise ValueError(f"{path} holds no model that marks the ends of words")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True

    def _encode(self, texts: list[str]) -> list[list[int]]:
        plain = [k for k, text in enumerate(texts) if _PLAIN.fullmatch(text)]
        found: list[list[int]] = [[]] * len(texts)
        joined = [" ".join(texts[k] for k in plain[at : at + JOINED]).lower() for at in range(0, len(plain), JOINED)]
        ids = [i for e in self.words.encode_batch_fast(joined, add_special_tokens=False) for i in e.ids]
        start = 0
        for k, end in zip(plain, (np.flatnonzero(self.ends[ids]) + 1).tolist() if ids else [], strict=True):
            found[k] = ids[start:end]
            start = end
        known = set(plain)
        others = [k for k in range(len(texts)) if k not in known]
        for k, own in zip(others, super()._encode([texts[k] for k in others]), strict=True):
            found[k] = own
        return found
