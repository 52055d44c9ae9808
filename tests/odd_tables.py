"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

from larder.schemas import CPU, MEMORY, NUTRIENTS, PRODUCT_COLUMNS

INVALID_VALUES = (None, math.nan, math.inf, -math.inf)
HEADER = ",".join(PRODUCT_COLUMNS)

MIDNIGHT = datetime(2025, 5, 6, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2025, 5, 5, 9, 30, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_LISTS = (None, "", " ", ",", "A", "a, A ,,b", "b,\ta", "é,é,É", "😀,￮", "x y, x  y")
_CSV_TEXTS = (
    *(
        "",
        '""',
        "007",
        " padded ",
        "NaN",
        "null",
        "#note",
        "é😀",
        "\t",
        "a b",
        "a\u0085",
    ),
    *(
        '12" pizza',
        "back\\slash",
        "end\\",
        '"a,b"',
        '" a "',
        '","',
        ' "late quote"',
        'a""b',
    ),
    *(
        r'"say \"hi\""',
        r'"\""',
        r'"\\"',
        r'"a\\"',
        r'"\\\""',
        r'"a\",b"',
        r'"\\\\"',
        r'"a\b"',
    ),
)
_CSV_NUMBERS = (
    *(
        "",
        '""',
        "0",
        "-0",
        "+7",
        "007",
        '"12"',
        "2147483648",
        "9223372036854775807",
        "1.",
        ".5",
    ),
    *(
        "-9223372036854775808",
        "9223372036854775808",
        "2.5e-05",
        "1E3",
        "NaN",
        "nan",
        "traces",
    ),
    *('"1,5"', "2d", "5f", "0x10", "1e", "-", ".", "١٢٣", "1_000"),
)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ids = [
        (partition_id << 33) + offset
        for partition_id in (-1, 0, 5)
        for offset in range(70)
    ]
    samples = metric_samples(rng)
    return {
        "product_csv": make_csv_lines(rng),
        "products_raw": [
            {"id": id_, **make_product(rng, codes=40)} for id_ in ids[:180]
        ],
        "product_edits": product_edits(rng),
        "products_features": [
            {"id": id_, "features": make_vector(rng, 3)} for id_ in ids[10:200]
        ],
        "products_predictions": predictions(rng, ids[20:]),
        "model_centroids": model_centroids(rng),
        "embeddings": [
            {
                "vec_id": id_,
                "embedding": make_vector(rng, 64),
                "label": rng.choice((None, -1, 2, 9)),
            }
            for id_ in range(80)
        ],
        "metric_samples": samples,
        "step_attempts": step_attempts(rng),
        "panel_requests": panel_requests(rng, samples),
    }


def make_csv_lines(rng: random.Random) -> list[dict]:
    def make_line() -> str:
        if rng.random() < 0.5:
            return ",".join(
                [*"cnbkyi", "1", *(str(rng.randrange(40)) for _ in NUTRIENTS)]
            )
        fields = rng.choices(_CSV_TEXTS, k=6) + rng.choices(_CSV_NUMBERS, k=9)
        return ",".join(fields[: rng.choice((1, 4, 12, 13, 13, 13, 13, 15))])

    long_field = '"' + 'x, \\" ' * 5000 + '"'
    files = {
        "b.csv": [make_line() for _ in range(300)]
        + ["", "   ", "\t", HEADER, long_field, ",", ","],
        "long name " * 25: ["a," * 30_000],
        "B 100%+é/😀.csv": [make_line() for _ in range(60)],
        "￮.csv": [make_line() for _ in range(5)],
        "😀.csv": [make_line()],
        "_hidden.csv.gz": [make_line(), make_line()],
        "": [make_line()],
        "only-header.csv": [],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate([HEADER, *lines], 1)
    ]


def make_product(rng: random.Random, codes: int) -> dict:
    def make_nutrient_value() -> float | None:
        if rng.random() < 0.85:
            return round(rng.uniform(0, 60), 1)
        return rng.choice((*INVALID_VALUES, -1.0, -0.0, 100.0, 100.5, 900.0, 901.0))

    code = f"{rng.randrange(codes):04}"
    return {
        "code": rng.choice((None, "", "hot", "hot", "hot", "HOT", *[code] * 5)),
        "product_name": rng.choice(
            (None, "", "NaN", " Tea ", "o'clock", "x" * 40_000, *"abcdef")
        ),
        "brands": rng.choice(_LISTS),
        "categories": rng.choice((*_LISTS, ",".join(rng.sample("cdefghijklmnop", 6)))),
        "countries": "",
        "ingredients_text": "water",
        "last_modified_t": rng.choice((None, -5, 1, 2, 2, 3, 3, 3)),
        **{nutrient: make_nutrient_value() for nutrient in NUTRIENTS},
    }


def product_edits(rng: random.Random) -> list[dict]:
    def make_timestamp() -> datetime:
        return MIDNIGHT + timedelta(
            days=rng.randrange(4), microseconds=rng.choice((-1, 0, 1))
        )

    edits = [
        {"edit_id": id_, "received_at": make_timestamp(), **make_product(rng, 60)}
        for id_ in range(150)
    ]
    edits += rng.choices(edits, k=30) + [edits[3]] * 40
    return rng.sample(edits, len(edits))


def make_vector(rng: random.Random, dimensions: int) -> list | None:
    values = [rng.gauss(0, 1) for _ in range(dimensions)]
    if rng.random() < 0.7:
        return values
    invalid_vectors = [[invalid, *values[1:]] for invalid in INVALID_VALUES] + [
        [*values[2:], math.nan, None]
    ]
    return rng.choice(
        (
            None,
            [],
            values[1:],
            [*values, None],
            *invalid_vectors,
            *[[0.1] * dimensions] * 6,
        )
    )


def predictions(rng: random.Random, ids: list[int]) -> list[dict]:
    singleton_clusters = {id_: 100 + i for i, id_ in enumerate([*ids[:4], ids[-1]])}
    return [
        {
            "id": id_,
            "prediction": singleton_clusters.get(id_, rng.choice((-3, 0, 0, 7))),
        }
        for id_ in ids
    ]


def model_centroids(rng: random.Random) -> list[dict]:
    rows = []
    for name, num_clusters in {
        "current": 5,
        "previous": 5,
        "coarse": 3,
        "fine": 64,
    }.items():
        centroids = [
            [rng.gauss(0, 1) for _ in range(3)] for _ in range(num_clusters - 2)
        ]
        centroids += [centroids[0], [500.0, 0.0, 0.0]]
        rows += [
            {"model_name": name, "prediction": cluster_id, "centroid": centroid}
            for cluster_id, centroid in enumerate(centroids)
        ]
    return rng.sample(rows, len(rows))


def metric_samples(rng: random.Random) -> list[dict]:
    intervals = (
        *[10] * 12,
        1e-6,
        0.5,
        9.987,
        20,
        29.999999,
        30,
        30.000001,
        870,
        900,
        3600,
        259_200,
    )
    zone = {"zone": "zone-b"}
    rows = []
    for container_index in range(16):
        labels = {
            "namespace": rng.choice(("etl", "etl", "etl", "etl", "ETL", "", None)),
            "pod": rng.choice(("busy", "busy", "busy", "etl", "other", "", None)),
            "container": rng.choice((*["main"] * 8, "main-proxy", "", None)),
            "container_id": f"c{container_index % 12}",
            "extra_labels": rng.choice((None, {}, zone, {**zone, "a": None})),
        }
        for metric in (MEMORY["metric"], CPU["metric"], "other"):
            ts = (MIDNIGHT, MIDNIGHT, RETENTION_CUTOFF, EPOCH)[
                container_index % 4
            ] - timedelta(seconds=60)
            value = 0.0
            for _ in range(rng.choice((1, 2, 40, 40, 40))):
                if metric == MEMORY["metric"]:
                    value = float(rng.randrange(-1, 11) * 100)
                else:
                    value = rng.choice(
                        (value, value / 3, *[value + rng.uniform(0, 20)] * 6)
                    )
                reported_values = rng.choice(
                    (*[[value]] * 8, [value] * 2, [value, value + 5], INVALID_VALUES)
                )
                for reported_value in reported_values:
                    delay = timedelta(
                        seconds=rng.choice((0, 1, 1, 60, 60.000001, 200_000))
                    )
                    sample = {
                        "metric": metric,
                        "ts": ts,
                        "value": reported_value,
                        "received_at": ts + delay,
                    }
                    rows.append({**labels, **sample})
                ts += timedelta(seconds=rng.choice(intervals))
    return rng.sample(rows, len(rows))


def step_attempts(rng: random.Random) -> list[dict]:
    return [
        {
            "attempt_id": id_,
            "run_id": id_ // 5,
            "step": rng.choice(("ingest", "extract", "model", "load")),
            "attempt": rng.choice((1, 1, 2)),
            "namespace": "etl",
            "pod": "busy",
            "container_id": rng.choice(
                (None, "unseen", "c1", *[f"c{rng.randrange(12)}"] * 4)
            ),
            "started_at": MIDNIGHT + timedelta(minutes=id_),
            "finished_at": rng.choice(
                (None, *[MIDNIGHT + timedelta(minutes=id_ + 0.5)] * 4)
            ),
            "exit_code": rng.choice((None, 0, 0, 0, 137)),
            "cpu_limit": rng.choice((*INVALID_VALUES, 0.0, -1.0, 2.0, 2.0, 2.0)),
            "memory_limit": rng.choice((None, 0, -5, 1000, 1000, 1111, 1112)),
        }
        for id_ in range(50)
    ]


def panel_requests(rng: random.Random, samples: list[dict]) -> list[dict]:
    requests = []
    for sample in rng.choices(samples, k=300):
        start_offset = rng.choice(
            (0, 1e-6, -1e-6, -29.999999, -30, 7, 60, 1801, 90_000)
        )
        duration = rng.choice(
            (0, 1e-6, 25, 60, 300, 4000, start_offset, -10, 86_400 * 20)
        )
        steps = (
            (3600, 7001)
            if duration > 4000
            else (None, 0, -1, 1, 7, 10, 15, 600, 2**31 - 1)
        )
        start = sample["ts"] - timedelta(seconds=start_offset)
        requests.append(
            {
                "namespace": sample["namespace"],
                "pod": rng.choice((*[sample["pod"]] * 9, "unknown")),
                "range_start": start,
                "range_end": start + timedelta(seconds=duration),
                "step_seconds": rng.choice(steps),
            }
        )
    return [
        {"request_id": id_, **request}
        for id_, request in enumerate(requests + requests[:20])
    ]
