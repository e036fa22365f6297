"""DuckDB reference queries that the tests use to verify the sensor jobs."""

from kinetrace.operators.readings import CHANNELS


def _format_per_channel(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(channel) for channel in CHANNELS)


VALID_READINGS = f"""
SELECT DISTINCT * FROM sensor_samples WHERE {_format_per_channel("isfinite({})", " AND ")}
"""

FRAMED_READINGS = f"""
SELECT * FROM (
    SELECT *, (sample_no >> 6) - unnest([0, 1]) AS frame_no FROM ({VALID_READINGS})
) QUALIFY count(*) OVER (PARTITION BY subject, frame_no) = 128
"""

_PER_SENSOR = """
unnest(['acc', 'gyro']) AS sensor,
unnest([acc_x, gyro_x]) AS x, unnest([acc_y, gyro_y]) AS y, unnest([acc_z, gyro_z]) AS z
"""

_MEDIAN = """
CASE WHEN one.subject IS NULL OR other.subject IS NULL THEN own.{0}
     ELSE list_sort([one.{0}, own.{0}, other.{0}])[2] END AS {0}
"""

MOVING_MEDIANS = f"""
WITH valid AS ({VALID_READINGS})
SELECT own.subject, own.sample_no, {_format_per_channel(_MEDIAN)}
FROM valid own
LEFT JOIN valid one ON one.subject = own.subject AND one.sample_no = own.sample_no - 1
LEFT JOIN valid other ON other.subject = own.subject AND other.sample_no = own.sample_no + 1
"""

JERKS_AND_MAGNITUDES = f"""
WITH sensors AS (SELECT subject, sample_no, {_PER_SENSOR} FROM ({VALID_READINGS}))
SELECT own.subject, own.sample_no, own.sensor, sqrt(own.x ^ 2 + own.y ^ 2 + own.z ^ 2) AS magnitude,
       50 * (own.x - was.x) AS jerk_x, 50 * (own.y - was.y) AS jerk_y,
       50 * (own.z - was.z) AS jerk_z,
       sqrt(jerk_x ^ 2 + jerk_y ^ 2 + jerk_z ^ 2) AS jerk_magnitude
FROM sensors own
LEFT JOIN sensors was
    ON was.subject = own.subject AND was.sensor = own.sensor AND was.sample_no = own.sample_no - 1
"""

FRAMES = f"""
WITH framed AS ({FRAMED_READINGS}),
commonest AS (
    SELECT subject, frame_no, activity FROM framed WHERE activity IS NOT NULL
    GROUP BY subject, frame_no, activity
    QUALIFY row_number() OVER (PARTITION BY subject, frame_no ORDER BY count(*) DESC, activity) = 1
)
SELECT subject, frame_no, arg_min(ts, sample_no) AS start_ts, commonest.activity,
       {_format_per_channel("list({0} ORDER BY sample_no) AS {0}")}
FROM framed LEFT JOIN commonest USING (subject, frame_no)
GROUP BY subject, frame_no, commonest.activity
"""

AXIS_FEATURES = f"""
SELECT subject, frame_no, sensor, avg(abs(x) + abs(y) + abs(z)) AS magnitude_area,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr_xy,
       CASE WHEN min(x) < max(x) AND min(z) < max(z) THEN corr(x, z) END AS corr_xz,
       CASE WHEN min(y) < max(y) AND min(z) < max(z) THEN corr(y, z) END AS corr_yz
FROM (SELECT subject, frame_no, {_PER_SENSOR} FROM ({FRAMED_READINGS}))
GROUP BY subject, frame_no, sensor
"""
