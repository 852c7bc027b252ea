"""Pre-tokens that were merged once are remembered for the rest of a task."""

import base64

from riskframe.llm.byte_bpe import ByteBpe


def test_many_distinct_pre_tokens_are_merged_once():
    bpe = ByteBpe(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    bpe.encode_batch([str(i) + "," for i in range(160_000)])
    bpe.encode_batch(["a"])
    assert "159999" in bpe.memo
