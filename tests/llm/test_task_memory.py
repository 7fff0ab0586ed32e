import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cargolens.llm import repeated_lines, repeated_passages


def _peak(step, batch):
    tracemalloc.start()
    try:
        assert sum(len(part) for part in step([batch])) >= 0
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("step", [repeated_passages._occurrences(400), repeated_lines._rewrite(40)])
def test_many_texts_take_little_memory_at_once(step):
    # Random letters, made up for the test: 4 MB in 2,000 texts.
    letters = np.random.default_rng(5).integers(97, 123, (2000, 2000), np.uint8)
    texts = [row.tobytes().decode() for row in letters]
    ids, none = pa.array(range(2000), pa.int64()), pa.nulls(2000, pa.list_(pa.int64()))
    batch = pa.record_batch([ids, ids, ids, pa.array(texts), none], ["doc_id", "row", "others", "text", "unwanted"])
    _peak(step, batch.slice(0, 1))  # Tables of powers are made once and stay.
    assert _peak(step, batch) < 60 << 20
