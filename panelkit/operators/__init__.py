"""General operators over DataFrames of entity-by-time panels.

* ``columns``   - Parquet-safe column names, renamed by position.
* ``panel``     - slicing, measure selection, narrowing, roll-ups, key alignment.
* ``fill``      - value-based (RANGE) forward/backward fills, flagged imputation,
  series completion.
* ``reshape``   - pivot with deterministic picks, unpivot without NULL cells.
* ``rank``      - top-k with ties, limited per group before the shuffle.
* ``asof``      - latest right-side row at or before each left row.
* ``revisions`` - winning corrections, merge into a keyed table, version history.
* ``stats``     - least squares, Pearson, vectorised sigma clipping.

All are lazy transformations: nothing runs until an action or a write.
"""
