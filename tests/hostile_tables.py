"""Small adversarial input tables with far more data quality issues than real data.

All data is synthetic, including the malformed text lines. The tables are skewed: one zone, one trip id,
one DAG and one asset each account for about a third of their table. Values cover every boundary
condition, and nullable columns frequently contain nulls.
"""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import arrow_table, dag, job
from tripmill.lineage.queries import TRIPS_ASSET
from tripmill.sources.tables import TABLE_SCHEMAS

ONE_MICROSECOND = timedelta(microseconds=1)
ZONES = [
    "Harbour",
    "harbour",
    " Harbour",
    "Harbour ",
    "",
    "Café",
    "Café",
    'Old "Town", East',
    "\\N",
]
ZONES += ["\U0001f695", "Ａ", "long " * 150, *"PQRST"]
BLANKS = ["", " ", "\t\n", " ", " \u0085", None]
BUSY_DAYS = [
    date(2015, 8, 30),
    date(2015, 9, 1),
    date(2015, 9, 7),
    date(2015, 9, 30),
    date(2015, 10, 4),
]
EDGE_CASE_AMOUNTS = [0.0, -0.0, -3.5, math.nan, math.inf, 1e12, 1e-9]
EDGE_CASE_DATES = [
    "2015-09-31",
    "2015-9-1",
    " 2015-09-01",
    "2015-09-01\n",
    "0000-01-01",
    "20150901",
    " ",
    "٢015-09-01",
]
EDGE_CASE_FIELDS = [
    "",
    " 1",
    "1 ",
    "+1",
    "1.",
    ".5",
    "1e3",
    "nan",
    "Infinity",
    "\\N",
    "\\n",
    "-0",
    "007",
    "٣",
    "1\n",
]
EDGE_CASE_FIELDS += [
    "2147483648",
    "9223372036854775808",
    "-9223372036854775808",
    "1.0",
    "2015-09-01",
    "2015-02-29 10:00:00",
]
EDGE_CASE_FIELDS += [
    "2016-02-29 23:59:59",
    "2015-09-01 24:00:00",
    "2015-09-01 23:59:60",
    "0000-01-01 00:00:00",
]
EDGE_CASE_FIELDS += [
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "2015-09-01T10:00:00",
    "2015-10-04 02:30:00",
]


class _TableGenerator(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def mostly(self, default, alternatives, probability=0.05):
        return self.choice(alternatives) if self.chance(probability) else default

    def with_nulls(self, row, *required_columns):
        return {
            name: value if name in required_columns or not self.chance(0.03) else None
            for name, value in row.items()
        }

    def day(self):
        return self.mostly(
            date(2015, 6, 25) + timedelta(days=self.randrange(135)), BUSY_DAYS, 0.4
        )

    def moment(self):
        midnight = datetime.combine(self.day(), datetime.min.time())
        boundary_offsets = [
            timedelta(0),
            timedelta(days=1) - ONE_MICROSECOND,
            timedelta(minutes=30),
            timedelta(hours=1) + ONE_MICROSECOND,
        ]
        return midnight + self.mostly(
            timedelta(seconds=self.randrange(345_600) / 4), boundary_offsets, 0.1
        )

    def record(self):
        pickup = self.mostly(
            self.moment(),
            [datetime(1969, 12, 31, 23, 59, 58, 500_000), datetime(2015, 1, 1)],
            0.01,
        )
        durations = [
            timedelta(0),
            ONE_MICROSECOND,
            -ONE_MICROSECOND,
            timedelta(days=3),
            timedelta(minutes=30),
            timedelta(milliseconds=900),
        ]
        minutes = self.randrange(2, 40)
        miles = self.randrange(1, 80) / 8
        fare = 2.5 + 2 * miles + minutes / 4 + self.randrange(4) / 4
        return {
            "trip_id": self.mostly(self.randrange(2_500), [7], 0.33),
            "pickup_datetime": pickup,
            "dropoff_datetime": pickup
            + self.mostly(timedelta(minutes=minutes), durations, 0.1),
            "passenger_count": self.choice([1, 1, 2, 0, 255, -1, 2**31 - 1]),
            "trip_distance": self.mostly(miles, EDGE_CASE_AMOUNTS),
            "fare_amount": self.mostly(fare, EDGE_CASE_AMOUNTS, 0.02),
            "tip_amount": self.mostly(self.randrange(4) / 2, EDGE_CASE_AMOUNTS, 0.01),
            "total_amount": self.mostly(fare + 1, EDGE_CASE_AMOUNTS, 0.02),
            "pickup_ntaname": self.mostly(self.choice(ZONES), ["Harbour"], 0.33),
        }

    def trips(self):
        for _ in range(3_000):
            record = self.record()
            cutoff = datetime.combine(
                record["pickup_datetime"].date(), datetime.min.time()
            ) + timedelta(hours=27)
            load_times = [
                cutoff,
                cutoff + ONE_MICROSECOND,
                cutoff + timedelta(days=1),
                self.moment(),
                datetime(2015, 10, 1, 12),
            ]
            extra_fields = {
                "dropoff_ntaname": self.choice(ZONES[:5]),
                "payment_type": self.choice(["card", "card", "cash", "Card"]),
                "loaded_at": self.mostly(record["dropoff_datetime"], load_times, 0.3),
            }
            yield from [self.with_nulls(record | extra_fields)] * self.mostly(
                1, [2, 2, 3, 25], 0.03
            )

    def trip_changes(self):
        for change_id in self.sample(range(10_000), 500):
            cdc_metadata = {
                "change_id": change_id,
                "change_type": self.choice(
                    ["insert", "update", "update", "delete", "Update", "merge"]
                ),
                "changed_at": datetime(2015, self.randrange(7, 12), 1),
            }
            yield from [
                self.with_nulls(cdc_metadata | self.record(), "change_id")
            ] * self.mostly(1, [2], 0.1)

    def trip_lines(self):
        valid_fields = [
            "17",
            "2015-09-01 10:00:00",
            "2015-09-01 10:10:00",
            "2",
            "1.25",
            "-8",
            "0",
            "9.50",
            "Harbour",
        ]
        lines = [
            None,
            "",
            "\t" * 8,
            ",".join(valid_fields),
            "\t".join(valid_fields[:8]),
            "\t".join([*valid_fields, ""]),
        ]
        lines += [
            "\t".join([*valid_fields[:i], value, *valid_fields[i + 1 :]])
            for i in range(9)
            for value in EDGE_CASE_FIELDS
        ]
        for index, text in enumerate(lines):
            yield {
                "file_name": f"landing/{index % 3}.tsv",
                "line_no": index // 3 + 2,
                "line_text": text,
            }
        yield {
            "file_name": "landing/0.tsv",
            "line_no": 1,
            "line_text": "\t".join(valid_fields),
        }

    def stored_stats(self):
        for _ in range(400):
            averages = {
                name: self.mostly(1.5, [2.5, math.nan], 0.4)
                for name in TABLE_SCHEMAS["stored_stats"]
                if "avg" in name
            }
            row = {
                "pickup_date": self.day(),
                "pickup_ntaname": self.choice(ZONES[:6]),
                "trip_count": self.randrange(1, 4),
                "passenger_count": self.randrange(2),
                "processed_at": datetime(2015, self.choice([9, 12]), 1),
            }
            yield from [row | averages] * self.mostly(1, [2])

    def city_zones(self):
        borough_by_zone = {
            "Harbour": "North",
            "HARBOUR": "South",
            "Café": "North",
            "P": None,
            "Q": "South",
            "Unused": "West",
        }
        return [
            {"ntaname": name, "borough": borough}
            for name, borough in borough_by_zone.items()
        ]

    def job_manifests(self):
        """Yield a job chain (0-29), jobs sharing a hot asset (30-59), then jobs with random dependencies and a cycle."""
        for index in range(150):
            inputs = [f"t{index - 1}" if index else TRIPS_ASSET]
            outputs = [f"t{index}"]
            if 30 <= index < 60:
                inputs = [self.choice(["busy", "busy", "t20", "source"])]
                outputs += ["busy"] * self.choice([0, 1])
            elif index >= 60:
                nearby_assets = [
                    f"t{self.mostly(index - self.randrange(1, 6), [index, index + 2], 0.15)}"
                    for _ in "ab"
                ]
                inputs = [
                    self.mostly(asset, [TRIPS_ASSET, "T1", *BLANKS], 0.06)
                    for asset in nearby_assets[: index % 3]
                ]
                outputs += self.mostly([], [outputs, ["log"], [None], [" "]], 0.08)
            manifest = {
                "job_file": f"jobs/{index}.yaml",
                "job_id": f"j{index}",
                "application": self.mostly("app.py", BLANKS, 0.02),
                "inputs": inputs,
                "outputs": outputs,
                "arguments": [self.mostly("--full", BLANKS, 0.02)],
            }
            yield manifest if index < 30 else self.with_nulls(manifest, "job_file")
        for index in range(9):
            yield job(f"ring{index}", [f"r{index}", "t3"], [f"r{(index + 1) % 9}"])
        for index, job_id in enumerate(["j70", "j70", "j120", *BLANKS, *BLANKS]):
            assets = {
                "inputs": [f"t{self.randrange(150)}"],
                "outputs": [f"t{self.randrange(140, 160)}"],
            }
            yield {
                "job_file": f"{self.choice('Jz')}{index}",
                "job_id": job_id,
                "application": "app.py",
            } | assets

    def dag_manifests(self):
        large_dags = {
            "dags/zone_stats.yaml": range(35),
            "all": range(150),
            "crowd": range(30, 60),
            "chain": range(30),
        }
        small_dags = {
            f"dags/{n}.yaml": range(
                start := self.randrange(140), start + self.randrange(9)
            )
            for n in range(90)
        }
        for dag_file, job_indices in (large_dags | small_dags).items():
            jobs = [f"j{index}" for index in self.sample(job_indices, len(job_indices))]
            env_var = {
                "var_name": self.mostly("HOST", BLANKS),
                "var_text": self.mostly("here", BLANKS),
            }
            manifest = {
                "dag_file": dag_file,
                "dag_id": self.mostly(self.choice([dag_file, "shared"]), BLANKS),
                "schedule": self.mostly("0 3 * * *", BLANKS, 0.02),
                "start_date": self.mostly("2015-01-01", BLANKS, 0.02),
                "tags": [self.mostly("core", BLANKS, 0.02)],
                "jobs": jobs
                + self.mostly(
                    [], [jobs[:1], ["ghost", "ghost"], [" "], [None, None]], 0.15
                ),
                "spark": self.with_nulls(
                    {
                        "jars_env": "JARS",
                        "env_vars": [self.mostly(env_var, [None], 0.02)],
                    }
                ),
            }
            yield (
                manifest
                if dag_file in large_dags
                else self.with_nulls(manifest, "dag_file")
            )
        yield dag("closed ring", [f"ring{index}" for index in range(9)])
        yield dag("open ring", [f"ring{index}" for index in range(8)])

    def dag_runs(self):
        for run_id in range(300):
            start = self.moment().replace(minute=0, second=0, microsecond=0)
            durations = [
                timedelta(0),
                -ONE_MICROSECOND,
                ONE_MICROSECOND,
                timedelta(days=400),
                timedelta(hours=1) + ONE_MICROSECOND,
            ]
            first_date = self.mostly(
                self.choice(["", "", str(self.day())]),
                [*EDGE_CASE_DATES, "1960-01-01"],
                0.12,
            )
            last_date = self.mostly(
                self.choice(["", str(self.day())]),
                [*EDGE_CASE_DATES, "2099-12-31"],
                0.08,
            )
            run = {
                "run_id": run_id,
                "dag_file": self.choice(
                    ["dags/zone_stats.yaml", f"dags/{self.randrange(95)}.yaml", "crowd"]
                ),
                "run_type": "manual",
                "run_after": start,
                "data_interval_start": self.choice([None, start - timedelta(hours=30)]),
                "first_date": first_date,
                "last_date": last_date,
                "ended_at": start
                + self.mostly(timedelta(hours=self.randrange(1, 4)), durations, 0.2),
            }
            yield self.with_nulls(run, "run_id", "dag_file", "run_type", "run_after")

    def task_runs(self):
        attempts = [
            (run_id, f"j{job_index}", try_number + 1)
            for run_id in range(0, 310, 7)
            for job_index in range(155)
            for try_number in range(self.mostly(1, [0, 2, 3], 0.06))
        ]
        for attempt_id, (run_id, job_id, try_number) in enumerate(
            self.sample(attempts, len(attempts))
        ):
            start = datetime(2015, 9, 1) + timedelta(
                minutes=int(job_id[1:]) + self.mostly(0, [-5, 5])
            )
            attempt = {
                "attempt_id": attempt_id,
                "run_id": run_id,
                "job_id": job_id,
                "try_number": try_number,
                "outcome": self.mostly("success", ["failed", "running", "Success"]),
                "started_at": start,
                "ended_at": start
                + timedelta(seconds=self.choice([60, 59.9, 0, -1, self.randrange(90)])),
            }
            yield self.with_nulls(
                attempt, "attempt_id", "run_id", "job_id", "try_number"
            )


def write_adversarial_tables(output_dir, seed=1):
    """Write all input tables to ``output_dir`` and return its path."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = getattr(_TableGenerator(f"{name} {seed}"), name)()
        pq.write_table(arrow_table(rows, schema), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir):
    """Write an empty table for each input schema."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(arrow_table([], schema), f"{output_dir}/{name}.parquet")
    return str(output_dir)
