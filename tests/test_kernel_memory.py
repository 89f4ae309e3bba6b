"""Tests for the peak memory a task uses to process one block of edges."""

import subprocess
import sys
from pathlib import Path

# Arrow only reports peak memory for the whole process, so run the block contraction in a subprocess.
BYTES_PER_EDGE_SCRIPT = """
import tracemalloc
import numpy as np
import pyarrow as pa
from trisketch.operators.graph.kernels import local_leaders

edges = pa.table(list(np.random.default_rng(1).integers(0, 5_000_000, (2, 600_000))), ["src", "dst"])
tracemalloc.start()
local_leaders(edges, seed=0)
print((tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()) / len(edges))
"""


def test_block_contraction_memory_per_edge_is_bounded():
    assert (
        float(
            subprocess.check_output(
                [sys.executable, "-c", BYTES_PER_EDGE_SCRIPT],
                cwd=Path(__file__).parents[1],
            )
        )
        < 120
    )
