"""The repair run against a plain recount of pages, readings and product."""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import stationflow.jobs as jobs
from tests.conftest import duck

PARAMETERS = ("prec_no", "block_no", "year", "month", "day")


def usable_pages(pages):
    """Cells of the latest usable page of each station-day."""
    best = {}
    for url, fetched_at, page_id, status, html in pages:
        if "10min_s1.php?" not in url or status != 200 or not html:
            continue
        values = dict(part.split("=") for part in url.split("?")[1].split("&"))
        province, city, year, month, day = (values[p] for p in PARAMETERS)
        rows = [re.findall(r"<td\b[^>]*>(.*?)</td>", row, re.S) for row in re.findall(r"<tr\b[^>]*>(.*?)</tr>", html, re.S)]
        rows = [row for row in rows if len(row) == 11]
        key = (province, city, f"{year}-{int(month):02d}-{int(day):02d}")
        if rows and html.rfind("<tr") < html.rfind("</tr>") and (key not in best or (fetched_at, page_id) > best[key][0]):
            best[key] = ((fetched_at, page_id), rows)
    return {key: rows for key, (_, rows) in best.items()}


def test_repaired_days_and_their_published_temperatures(spark, tables_dir):
    read = lambda sql: duck(tables_dir).execute(sql).fetchall()
    columns = "url, fetched_at, page_id, http_status, html"
    pages = usable_pages(read(f"SELECT {columns} FROM raw_pages UNION ALL SELECT {columns} FROM refetched_pages"))
    key = "province_code, city_code, CAST(input_date AS VARCHAR)"
    readings = read(f"SELECT {key}, wind_direction_avg, wind_direction_max FROM raw_weather")
    loaded, faulty = {r[:3] for r in readings}, set(read(f"SELECT {key} FROM faulty_days"))
    repaired = {k for k in pages if k in faulty or k not in loaded}
    after = [r for r in readings if r[:3] not in repaired] + [(*k, row[7] or None, row[9] or None) for k in repaired for row in pages[k]]
    counts = [defaultdict(Counter), defaultdict(Counter)]
    for province, city, day, *labels in after:
        for count, label in zip(counts, labels, strict=True):
            count[(day, city)][(province, label)] += 1

    def winner(count, day, city):
        order = lambda x: (-x[1], x[0][1] is None, x[0][1] or "", x[0][0] is None, x[0][0] or "")
        return min(count[(day, city)].items(), key=order)[0][0]

    published = {r[:3]: r[3:] for r in read(f"SELECT {key}, air_temperature_c, kind FROM published_product")}
    want = {}
    for province, city, day in repaired:
        numbers = [Decimal(row[4]) for row in pages[(province, city, day)] if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", row[4])]
        old = published.get((province, city, day), (None, None))
        measured = numbers and all(winner(count, day, city) == province for count in counts)
        mean = float((sum(numbers) / len(numbers)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if measured else None
        want[(province, city, day)] = (old[0], mean, "actual") if measured else (old[0], *old)
    got = {(r["province_code"], r["city_code"], str(r["input_date"])): (r["old_temperature_c"], r["new_temperature_c"], r["kind"])
           for r in jobs.repair_run(spark, tables_dir).collect()}
    assert got == want != {}
