"""Edge cases for every input table. All are synthetic, including malformed bodies and lines."""

from __future__ import annotations

from loadcast.schemas import CONTAINER_METRICS, CPU_METRICS, LEGACY_CSV_CELLS
from loadcast.time_range import DAY, DEFAULT_CUTOFF, DEFAULT_RANGE, HOUR
from tests.tables import (
    APP,
    CONTAINER,
    HOST,
    T0,
    at,
    body,
    cpu,
    make_csv_file_rows,
    make_csv_line,
    job,
    mem,
    make_point,
    responses,
    sample,
    series,
)

FIRST = DEFAULT_RANGE.first_second
LAST = DEFAULT_RANGE.last_second
BOUNDARY_TIMES = (
    FIRST - 1,
    FIRST,
    LAST,
    LAST + 1,
    DEFAULT_CUTOFF,
    DEFAULT_CUTOFF + 1,
    T0 - 1,
    T0,
)
BOUNDARY_DELAYS = (HOUR, HOUR + 1e-6, -HOUR, -HOUR - 1e-6, 2 * DAY)
UNUSED_ID = 10**12

NUMERIC_CELLS = (
    " 7.5 ",
    '"7.5"',
    '" 7.5"',
    "+7",
    "7.",
    ".5",
    "75e-1",
    "1E2",
    "-0",
    "-1",
    "-1.0e0",
)
NON_NUMERIC_CELLS = (
    "",
    " ",
    "None",
    "nan",
    "Infinity",
    "1e999",
    "7f",
    "0x10",
    "1_0",
    "\t7",
    "٧",
    "7 5",
)

MEM_COLUMNS = ["time", "host", "mem_m3"]
CPU_COLUMNS = ["user_name", "cpu", "host", "time", "cpu_m7", "cpu_m14"]
SAMPLE_COLUMNS = ["source", "time", "hostname", "cpu_avg_pct", "extra", "cpu_avg_pct"]

MALFORMED_BODIES = (
    "",
    "null",
    "7",
    '"text"',
    "[]",
    f"[{body()}]",
    body() + " trailing",
    body() + "]}",
    body() + "," + body(),
    body(series("mem", MEM_COLUMNS, [T0, HOST, 1]))[:-3],
    "{'series': []}",
    '{"series": "unavailable"}',
    '{"series": {}}',
    '{"series": [null]}',
    '{"series": [7]}',
    body({"name": "mem", "columns": MEM_COLUMNS}),
    body({"columns": MEM_COLUMNS, "values": []}),
    body(series(7, MEM_COLUMNS)),
    body(series("mem", ["time", 7])),
    body(series("mem", ["time", None])),
    body(series("mem", MEM_COLUMNS, 7)),
    body(series("mem", MEM_COLUMNS, None)),
)
VALID_JSON_BODIES = (
    "{}",
    ' {\n "series" : null } ',
    body(error=None),
    body(error={"code": 7}),
    body(series("mem", MEM_COLUMNS)),
    body(series("mem", MEM_COLUMNS, [T0, "partial.test", 1]), error="gave up halfway"),
    body(series("disk", ["host", "used"], [HOST, 1])),
    body(
        series(
            "disk",
            ["time", "time", "note"],
            [T0, T0 + 1, 'a "quoted" é\n'],
            [T0, 1, True],
        )
    ),
    body(
        series(
            "mem",
            MEM_COLUMNS,
            [T0, HOST, "41.5"],
            [str(T0), HOST, "n/a"],
            [T0, None, 3],
        ),
        series(
            "cpu",
            CPU_COLUMNS,
            [None, "cpu-total", HOST, T0, 1e2, None],
            [*"abc", None, 1, 2],
        ),
        series(
            "mem",
            MEM_COLUMNS,
            [T0, HOST, 7],
            [T0, HOST],
            [T0, HOST, 1, 2],
            [0.5, HOST, 1],
        ),
    ),
    body(
        series(
            "nodemanager",
            SAMPLE_COLUMNS,
            [CONTAINER, T0, f"Hostname={HOST}", 12.5, "x", 99],
        ),
        series(
            "nodemanager", ["time", "source"], [T0, "JvmMetrics"], [LAST + 1, CONTAINER]
        ),
        series("NodeManager", ["time"], [T0]),
    ),
    body(
        series("cpu", CPU_COLUMNS),
        series("cpu", CPU_COLUMNS),
        series("mem", MEM_COLUMNS),
    ),
)

EDGE_CASE_SOURCES = (
    None,
    "",
    "container",
    CONTAINER.upper(),
    f"{CONTAINER} ",
    f"{CONTAINER}\n",
    CONTAINER + ".é" * 2000,
    "container_1500000000000_0007_01_000002",
    "ContainerResource_container_e01_1500000000000",
    "ContainerResource_container_e01_1500000000000_10007_01_000001",
    f"ContainerResource_container_e{'9' * 38}",
    f"ContainerResource_container_e{'9' * 39}",
    f"container_x container_1_{'7' * 30}_ container_3_4_",
)
EDGE_CASE_HOSTNAMES = (
    None,
    "",
    HOST,
    f"Hostname=Hostname={HOST}",
    "HostHostname=name=x",
    f"{HOST} ",
)
EDGE_CASE_APP_IDS = (
    None,
    "",
    f"{APP} ",
    "application_1500000000000_10007",
    "application_0_0999",
    "1000",
)

OUTLIER_SAMPLE = sample(T0 + 60, hostname="huge.test", nm_m44=1e9, cpu_avg_pct=1.0)

TABLES = {
    "nodemanager": [
        *(sample(time) for time in BOUNDARY_TIMES),
        *(sample(delay=delay) for delay in BOUNDARY_DELAYS),
        *(sample(source=source) for source in EDGE_CASE_SOURCES),
        *(sample(hostname=hostname) for hostname in EDGE_CASE_HOSTNAMES),
        *(sample(T0 + offset) for offset in (2, 3)),
        *(
            sample(cpu_avg_pct=value)
            for value in (None, -1.0, -0.5, -2.75, 0.0, 25.0, 100.0)
        ),
        sample(FIRST, hostname="edge.test"),
        sample(delay=2 * DAY, **dict.fromkeys(CONTAINER_METRICS)),
        sample(T0 + 60, source="container_1_2_3", **dict.fromkeys(CONTAINER_METRICS)),
        OUTLIER_SAMPLE,
    ],
    "host_cpu": [
        *(cpu(time) for time in BOUNDARY_TIMES),
        *(cpu(cpu=core) for core in (None, "cpu0", "CPU-TOTAL", "x cpu-total x")),
        *(
            cpu(user_name=name)
            for name in (None, "", ' a,"b" ', "line\r\nbreak\n", "é\\", "#")
        ),
        cpu(delay=HOUR, **dict.fromkeys(CPU_METRICS)),
        cpu(host=None),
        cpu(host=""),
        cpu(FIRST - 2, host="edge.test"),
        cpu(host="HostHostname=name=x"),
        cpu(host="Hostname=x"),
    ],
    "host_mem": [
        *(mem(time) for time in BOUNDARY_TIMES),
        mem(delay=-HOUR, mem_m3=None),
        mem(delay=3 * DAY, mem_m3=-1.0),
        mem(host=None),
        mem(host=""),
        mem(FIRST - 2, host="edge.test"),
        mem(host=f"{HOST} "),
    ],
    "resourcemanager": [
        make_point(
            hostname=f"Hostname={HOST}",
            service="yarn",
            source="ClusterMetrics",
            rm_m32=5.0,
        ),
        make_point(
            hostname=HOST, service="a yarn b", source="x.ClusterMetrics.y", rm_m42=0.0
        ),
        make_point(hostname=None, service="yarn", source="ClusterMetrics"),
        make_point(hostname=HOST, service=None, source="ClusterMetrics"),
    ],
    "spark_driver": [
        make_point(app_id=app_id, service="driver", source="jvm", sp_m8=0.0)
        for app_id in (APP, APP, "local-17", *EDGE_CASE_APP_IDS)
    ],
    "jobs_history": [
        job(UNUSED_ID),
        job(UNUSED_ID + 1, job_id=701, am_memory=None, received_at=at(T0 + 4 * DAY)),
        *(
            job(UNUSED_ID + 2 + n, app_id=app_id)
            for n, app_id in enumerate(EDGE_CASE_APP_IDS)
        ),
        job(UNUSED_ID + 100, app_id="application_"),
    ],
    "metric_responses": responses(
        None, *MALFORMED_BODIES, *VALID_JSON_BODIES, first_id=UNUSED_ID
    ),
    "feature_csv": [
        *make_csv_file_rows("one.csv", make_csv_line(), first_id=-5),
        *make_csv_file_rows("two.csv", make_csv_line(), make_csv_line(), first_id=-3),
        *make_csv_file_rows(
            "interleaved.csv", *[make_csv_line()] * 4, first_id=UNUSED_ID + 1, step=1000
        ),
        *make_csv_file_rows(
            "odd.csv",
            make_csv_line(),
            *(make_csv_line(nm_m44=cell) for cell in NUMERIC_CELLS + NON_NUMERIC_CELLS),
            *(make_csv_line(mem_avg_mb=cell) for cell in NUMERIC_CELLS),
            *(
                make_csv_line(user_name=cell)
                for cell in ('"a,""b"",c"', '""', 'a"b', " é ", "a\\")
            ),
            *(
                "",
                ",",
                "," * 18,
                make_csv_line() + ",",
                make_csv_line()[:40],
                "#" + make_csv_line(),
            ),
            *(
                "," * 20479,
                "," * 20480,
                make_csv_line(user_name='"' + '"",' * 30000 + '"'),
            ),
            make_csv_line(),
            first_id=UNUSED_ID,
            step=1000,
        ),
    ],
    "legacy_csv": make_csv_file_rows(
        "odd.csv",
        *(
            make_csv_line(LEGACY_CSV_CELLS, cpu_avg_pct=cell)
            for cell in NUMERIC_CELLS + NON_NUMERIC_CELLS
        ),
        *(
            make_csv_line(LEGACY_CSV_CELLS, app_id=cell)
            for cell in ("", f"{APP} ", "9" * 38, "9" * 39)
        ),
        make_csv_line(LEGACY_CSV_CELLS, container_id="container_1_2_3_4"),
        make_csv_line(),
        first_id=UNUSED_ID,
    ),
}
