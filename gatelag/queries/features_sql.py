"""DuckDB reference SQL for the queries in ``features``."""

from __future__ import annotations

from gatelag.queries.inputs_sql import TAKEOFFS, WITH_HISTORY, format_each
from gatelag.schema import CATEGORY_FIELDS

_WITH_INDEX = f"""{WITH_HISTORY},
ranks AS (
    SELECT field_name, category_value,
        (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category_value) - 1)::INTEGER AS idx,
        count(*) AS n, (count(*) OVER (PARTITION BY field_name))::INTEGER AS size
    FROM history UNPIVOT (category_value FOR field_name IN ({", ".join(CATEGORY_FIELDS)}))
    GROUP BY field_name, category_value)"""

_JOIN_INDEX = format_each(
    "JOIN ranks r_{0} ON r_{0}.field_name = '{0}' AND r_{0}.category_value = {0}",
    CATEGORY_FIELDS,
    " ",
)

STRING_INDEX = f"{_WITH_INDEX} SELECT * EXCLUDE (size) FROM ranks"

ONE_HOT_CODES = f"""{_WITH_INDEX}
SELECT flight_id, {format_each("r_{0}.idx AS {0}_slot, r_{0}.size AS {0}_size", CATEGORY_FIELDS)} FROM history {_JOIN_INDEX}"""

ENCODED_TAKEOFFS = f"""{_WITH_INDEX}
SELECT flight_id, {format_each("r_{0}.idx AS {0}_idx", CATEGORY_FIELDS)} FROM {TAKEOFFS} {_JOIN_INDEX} WHERE is_usable"""

PREPARED_FEATURES = f"""{WITH_HISTORY}
SELECT flight_id, {format_each("{0}")}, {format_each("scaled_{0}")}, arr_delay AS regression_label, class_label FROM history"""

SCALED_FEATURES = f"SELECT * EXCLUDE (class_label) FROM ({PREPARED_FEATURES})"

_MIN_MAX_TEMPLATE = "min({0})::DOUBLE AS low_{0}, max({0})::DOUBLE AS high_{0}"
_CLIPPED_SCALING_TEMPLATE = "if(low_{0} = high_{0}, 0.5, least(1, greatest(0, ({0} - low_{0}) / (high_{0} - low_{0})))) AS scaled_{0}"

FEATURES_SCALED_BY_TRAINING = f"""{WITH_HISTORY}
SELECT flight_id, is_train, {format_each(_CLIPPED_SCALING_TEMPLATE)},
    {format_each("{0} NOT BETWEEN low_{0} AND high_{0}", glue=" OR ")} AS out_of_range
FROM history, (SELECT {format_each(_MIN_MAX_TEMPLATE)} FROM history WHERE is_train)"""

TRAIN_TEST_SPLIT = f"{WITH_HISTORY} SELECT flight_id, is_train, fold FROM history"
