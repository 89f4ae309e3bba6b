"""Standard parameters, fixed so that results are reproducible and sketches from different jobs can be merged."""

from dataclasses import replace

from trisketch.functions.hashing import AffineHashes
from trisketch.operators.frequency.histogram import ItemRange
from trisketch.operators.frequency.sketch import SketchSpec

# Affine hash coefficients (a, b) modulo 8191, for coloring runs 0 to 4 and sketch rows 0 to 4.
COLOR_PAIRS = ((1237, 4099), (5003, 211), (7331, 6007), (389, 2749), (2861, 7919))
BUCKET_PAIRS = ((1543, 97), (3079, 389), (6151, 769), (4801, 5227), (2203, 7001))
SIGN_PAIRS = ((911, 3571), (7213, 1289), (2741, 6473), (5779, 449), (3967, 2017))

SEED = 42
COLORS = 4
COLOR_HASHES = AffineHashes(COLOR_PAIRS)

SKETCH = SketchSpec(512, AffineHashes(BUCKET_PAIRS), AffineHashes(SIGN_PAIRS))
# For reports that keep one sketch per stream across a large number of small streams.
NARROW_SKETCH = replace(SKETCH, width=64)
ITEM_RANGE = ItemRange(1, 1_000_000_000)
TOP_ITEMS = 10
