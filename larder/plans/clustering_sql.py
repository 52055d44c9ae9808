"""DuckDB SQL equivalents of the model scoring jobs. Fitting is tested against numpy instead."""

from larder.plans.shared_sql import (
    ASSIGNED,
    IS_LATEST_EDIT,
    POINTS,
    SCALED_ROWS,
    nearest_current_centroid,
)

NEAREST_CURRENT_CENTROIDS = f"""
WITH {POINTS}, {ASSIGNED}
SELECT id, prediction, squared_distance FROM assigned WHERE model_name = 'current'
"""

CLUSTERS_CHANGED_BY_EDITS = f"""
WITH {SCALED_ROWS},
newest AS (SELECT * FROM scaled_edits WHERE {IS_LATEST_EDIT}),
rescored AS (
    SELECT r.id, e.edit_id, {nearest_current_centroid("r.features")} AS old_prediction,
        {nearest_current_centroid("e.features")} AS new_prediction
    FROM scaled_products r JOIN newest e USING (code)
    WHERE r.last_modified_t IS NULL OR r.last_modified_t <= e.last_modified_t
)
SELECT * FROM rescored WHERE old_prediction IS DISTINCT FROM new_prediction
"""
