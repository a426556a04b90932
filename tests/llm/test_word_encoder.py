import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import Whitespace

from slabflow.llm.token_files import WordEncoder


class Counting:
    """A tokenizer that counts the texts it is given in batches."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode(self, *args, **kwargs):
        return self.tokenizer.encode(*args, **kwargs)

    def encode_batch_fast(self, texts, **kwargs):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **kwargs)


@pytest.mark.parametrize("special", [True, False])
def test_words_are_encoded_once_and_found_in_a_grown_table(special):
    tokenizer = Tokenizer(BPE({c: k for k, c in enumerate("0123456789w<|>end")} | {"w1": 20}, [("w", "1")]))
    tokenizer.pre_tokenizer = Whitespace()
    if special:
        tokenizer.add_special_tokens([AddedToken("<|end|>", normalized=False)])
    encoder = WordEncoder(tokenizer.to_str())
    encoder.tokenizer = counting = Counting(encoder.tokenizer)
    numbers = np.random.default_rng(2).permutation(60_000)
    texts = [" ".join(f"w{k}" for k in part) for part in np.split(numbers, 300)]
    texts += ["w1 <|end|> w2", "w3<|end|>", "<", "w7 < |end|>", None, "", *texts[:20]]
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    assert counting.texts < (2000 if special else 60_020)
