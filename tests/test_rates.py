"""The response of incident rates to the weather against a plain fit with one level per area and calendar month."""

import numpy as np
import pytest

from foglamp.plans import rates

COUNTS = "crime_type string, area_id int, year int, month int, n double"
WEATHER = "area_id int, date_id int, average_temp double, air_frost_days double, rainfall double, hours_of_sun double"


@pytest.fixture(scope="module")
def made_up(spark):
    """Six areas, three calendar months, seven years; drugs respond to temperature and rain, one category never varies."""
    draw = np.random.default_rng(4)
    dates = [(k, 2011 + k // 3, k % 3 + 1) for k in range(21)]
    weather, counts = [], []
    for area in range(1, 7):
        for key, year, month in dates:
            x = draw.normal([10 + 3 * month, 4, 60, 100], [2, 2, 25, 30])
            weather.append((area, key, *map(float, x)))
            n = int(draw.poisson(area * month * np.exp(0.12 * (x[0] - 16) - 0.006 * (x[2] - 60))))
            counts += [("Drugs", area, year, month, float(n))] * (n > 0)
    counts += [("Rare", 1, 2012, 1, 1.0), (None, 1, 2012, 1, 5.0), ("Drugs", 99, 2012, 1, 5.0)]
    weather += [weather[0], (1, 21, None, 1.0, 1.0, 1.0)]
    return (spark.createDataFrame(counts, COUNTS), spark.createDataFrame(weather, WEATHER),
            spark.createDataFrame([*dates, (21, 2018, 1)], "date_id int, year int, month int"), counts, weather, dates)


def plain_fit(counts, weather, dates):
    """Coefficients and standard errors of a Poisson regression with a dummy for every area and month, by Newton steps."""
    n = {c[1:4]: c[4] for c in counts if c[0] == "Drugs"}
    when = {k: (y, m) for k, y, m in dates}
    rows = [(w[0], when[w[1]][1], n.get((w[0], *when[w[1]]), 0.0), w[2:]) for w in dict.fromkeys(weather) if w[1] in when]
    levels = sorted({r[:2] for r in rows})
    x = np.array([[*r[3], *(r[:2] == s for s in levels)] for r in rows], dtype=float)
    x[:, :4] -= x[:, :4].mean(axis=0)
    y = np.array([r[2] for r in rows])
    b = np.linalg.lstsq(x, np.log(y + 0.5), rcond=None)[0]
    for _ in range(60):
        mu = np.exp(x @ b)
        b = b + np.linalg.solve((x * mu[:, None]).T @ x, x.T @ (y - mu))
    mu = np.exp(x @ b)
    spread = max(1.0, ((y - mu) ** 2 / mu).sum() / (len(y) - x.shape[1]))
    return b[:4], np.sqrt(spread * np.diag(np.linalg.inv((x * mu[:, None]).T @ x)))[:4]


def test_effects_equal_a_plain_fit(made_up):
    monthly, area_weather, calendar, counts, weather, dates = made_up
    got = {(r["crime_type"], r["measure"]): r for r in rates.weather_rate_effects(rates.comparable_months(monthly, area_weather, calendar)).collect()}
    assert set(got) == {(kind, m) for kind in ("Drugs", "Rare") for m in rates.MEASURES}
    for m, b, error in zip(rates.MEASURES, *plain_fit(counts, weather, dates)):
        row = got["Drugs", m]
        assert row["coefficient"] == pytest.approx(b, abs=1e-7) and row["standard_error"] == pytest.approx(error, rel=1e-5)
        assert row["rate_ratio"] == pytest.approx(np.exp(b))
        # A single incident can't tell an effect.
        assert tuple(got["Rare", m])[2:] == (1, None, None, None)
    assert got["Drugs", "average_temp"]["coefficient"] == pytest.approx(0.12, abs=0.04)


def test_no_rows(made_up):
    monthly, area_weather, calendar = made_up[:3]
    assert rates.weather_rate_effects(rates.comparable_months(monthly.limit(0), area_weather, calendar)).count() == 0
