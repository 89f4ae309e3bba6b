"""Count sketches saved together with their depth, width and hashes, without which the counters mean nothing."""

from pyspark.sql import SparkSession

from trisketch.operators.frequency.sketch import CountSketch, SketchSpec
from trisketch.sources.table_store import TableStore


def save_sketch(sketch: CountSketch, path: str) -> None:
    """Save the cells and per-sketch occurrence counts, overwriting any existing sketch with the same spec."""
    settings = {"sketch": sketch.spec.as_settings(), "keys": sketch.keys}
    with TableStore(sketch.cells.sparkSession, path, settings).commit() as txn:
        saved_sketch = CountSketch(
            txn.replace("cells", sketch.cells), sketch.spec, sketch.keys
        )
        txn.replace("occurrences", saved_sketch.occurrences())


def load_sketch(spark: SparkSession, path: str) -> CountSketch:
    """Load a sketch and its spec, as written by ``save_sketch`` or published by a streaming job."""
    snapshot = TableStore(spark, path).snapshot()
    cells = snapshot.read("cells")
    return CountSketch(
        cells,
        SketchSpec.from_settings(snapshot.settings["sketch"]),
        tuple(snapshot.settings["keys"]),
    )
