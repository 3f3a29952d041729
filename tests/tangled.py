"""Generate small random tables with colliding IDs, addresses, timestamps, tokens and rules.

All names, addresses and malformed records are synthetic test data.
"""

from datetime import datetime, time, timedelta
from random import Random

from cohortmail.dates import AS_OF, TODAY
from tests.support import WELCOME_CATALOG, make_catalog_row, digest, to_quoted_csv, utc

NAMES = (
    *(
        "ana",
        "ANA",
        "Ana",
        "",
        "  ",
        None,
        " luis ",
        "ana-MARÍA d'olmo",
        "o_2nd 3º",
        "嵐🌻иВАН",
    ),
    *('josé "pepe", jr', "back\\slash\\", "two\nlines", "cr\r\nlf\rx", '"'),
    "jose\N{COMBINING ACUTE ACCENT}x",
)
TYPES = (
    "NORMAL",
    "NORMAL",
    "NORMAL",
    "FIDELIZACION",
    "FIDE",
    "UNIV",
    "CORTESIA",
    "univ",
    "",
    None,
)
CODES = (
    *("DIGITAL_SIN_CLUB", "DIGITAL_CON_CLUB", "DIGITAL_CON_CLUB", "DIGITAL_IMPRESO"),
    *("DIGITAL_CLUB_IMPRESO", "PLAN_DIGITAL_SIN_CLUB", "OTRO", "", None),
)
PRODUCTS = (
    *(f"PRODUCTO{separator}MARCA" for separator in (" ", "\n", "🌻", "")),
    "producto_marca",
)
ADDRESS_VARIANTS = (
    str.upper,
    str.title,
    " {} ".format,
    "{}\t".format,
    "\N{NO-BREAK SPACE}{}".format,
    "\N{ZERO WIDTH NO-BREAK SPACE}{}".format,
)
TYPO_DOMAINS = (
    "corre.test crroeo.test coreo.tst córreó.test c🌻rreo.test corres.test".split()
)
ADDRESSES = (
    *(f"p{n}@correo.test" for n in range(30)),
    *("@", "ñandú@correo.test", '"q",@a@b.test', "line\nbreak@correo.test"),
)
JOBS = tuple(f"job_{n}" for n in range(14))
PROJECTS = ("project-1", "project-2")

# DST transitions, two months before them, month end, local noon and local midnight.
EDGE_CASE_TIMES = (
    *("2023-04-02 02:30", "2023-09-03 03:30", "2023-02-02 02:30", "2023-07-03 04:30"),
    *("2023-12-31 16:00", "2024-01-29 15:00", "2024-01-31 03:00", "2023-03-12 05:30"),
)
DURATION_SECONDS = (0, 0, 0.2509, 1, 1800, 1800, 3600, 90000, -1800, -1e-6)
DURATIONS = tuple(timedelta(seconds=seconds) for seconds in DURATION_SECONDS)


class _RandomRowGenerator(Random):
    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def address(self) -> str:
        address = self.choice(ADDRESSES)
        return (
            address if self.random() < 0.6 else self.choice(ADDRESS_VARIANTS)(address)
        )

    def recent_instant(self) -> datetime:
        return AS_OF.now - timedelta(hours=12 * self.randint(-1, 14))

    def token(self) -> str:
        segment_key = self.choice(WELCOME_CATALOG)["segment"]
        return digest(f"{TODAY - timedelta(self.randint(0, 2))}|paso {segment_key}")

    def rows(self, n_rows: int, make_row) -> list[dict]:
        """Generate `n_rows` rows, duplicate a sample of them and return them in random order."""
        rows = [make_row(index) for index in range(n_rows)]
        rows += self.sample(rows, n_rows // 8)
        self.shuffle(rows)
        return rows

    def user(self, _index: int) -> dict:
        return {
            "user_id": self.randint(-3, 70),
            "name": self.choice(NAMES),
            "person_type": self.mostly("N", "M", "J", "n", None),
        }

    def contact(self, index: int) -> dict:
        if index >= 130:
            domain = self.mostly(
                self.choice(["correo.test", "correa.test"]), *TYPO_DOMAINS
            )
            return {
                "user_id": self.choice([None, index]),
                "email": f"x{index}@{domain}",
            }
        return {
            "user_id": self.mostly(self.randint(-3, 75), None),
            "email": self.mostly(self.address(), None, "", "no-at-sign"),
            "is_active": self.mostly("Y", "Y", "N", "y", None),
            "is_default": self.mostly("Y", "Y", "N", None),
            "contact_type": self.mostly("03", "03", "3", "01", None),
        }

    def subscription(self, _index: int) -> dict:
        age_days = self.mostly(
            self.choice([1, 2, 2, 2, 3, 4, 5, 7, 12, 19]), *range(-5, 70), 396, 400
        )
        activated_at = datetime.combine(
            TODAY - timedelta(age_days), self.choice([time.min, time.max])
        )
        return {
            "order_id": self.randint(-3, 220),
            "doc_state": self.mostly("CO", "CO", "DR", "co", None),
            "activated_at": self.mostly(activated_at, activated_at, None),
            "status": self.mostly("ACTIVO", "ANULADO", None),
            "order_type": self.mostly(
                self.choice(["NUEVO", "RENOVACION"]), "CAMBIO", None
            ),
            "subscription_type": self.choice(TYPES),
            "loaded_at": self.mostly(self.recent_instant(), None),
        }

    def order_line(self, _index: int) -> dict:
        return {
            "order_id": self.mostly(self.randint(-3, 230), 5, None),
            "recipient_id": self.mostly(self.randint(-3, 75), 7, 7, None),
            "product": self.mostly("PLAN PRODUCTO_MARCA ANUAL", None, *PRODUCTS),
            "product_code": self.choice(CODES),
        }

    def bounce(self, _index: int) -> dict:
        destination = self.choice(
            [*ADDRESSES[:4], self.choice(ADDRESS_VARIANTS)(self.choice(ADDRESSES))]
        )
        return {
            "destination": destination,
            "bounced_at": self.mostly(self.recent_instant(), None),
        }

    def endpoint(self, _index: int) -> dict:
        two_months_ago = utc("2023-11-30 08:16")
        return {
            "address": self.mostly(self.choice(ADDRESSES), self.address()),
            "project_id": self.mostly(*PROJECTS),
            "send_token": self.token(),
            "channel_type": "EMAIL",
            "opt_out": self.mostly("NONE", "ALL", "all"),
            "greeting": self.choice(NAMES),
            "imported_at": self.mostly(
                self.recent_instant(),
                two_months_ago,
                two_months_ago - timedelta(microseconds=1),
            ),
        }

    def staged_record(self, index: int) -> dict:
        address = self.mostly(self.choice(ADDRESSES), self.address(), "", "no-at-sign")
        text = to_quoted_csv(
            self.mostly("EMAIL", "email", ""),
            address,
            self.mostly("NONE", "ALL", ""),
            self.mostly(digest(address), digest(address).upper(), ""),
            self.choice(NAMES) or "",
            self.mostly(self.token(), self.token() + "\n", self.token().upper(), ""),
        )
        unquoted = text.replace('"', "")
        malformed = (
            text[:-1],
            text + "\n",
            " " + text,
            text + ',""',
            text[8:],
            unquoted,
            "",
        )
        return {
            "file_name": f"export-{index % 7}.csv",
            "record_no": index // 7,
            "project_id": self.mostly(*PROJECTS),
            "staged_at": self.recent_instant(),
            "csv_text": self.mostly(text, *malformed),
        }

    def attempt(self, index: int) -> dict:
        other_jobs = ("daily_audiences", "source_load", "JOB_1", f"new_{index}")
        job = self.mostly(self.choice(JOBS), *other_jobs)
        upstream_candidates = (
            JOBS[JOBS.index(job) // 2 :][:2] if job in JOBS else ("job_13", "unknown")
        )
        started_at = utc(self.choice(EDGE_CASE_TIMES)) + timedelta(
            minutes=30 * self.randint(-2, 2)
        )
        started_at -= timedelta(microseconds=self.mostly(0, 1))
        return {
            "attempt_id": index,
            "job": job,
            "upstream_job": self.mostly(self.choice(upstream_candidates), None),
            "started_at": started_at,
            "finished_at": self.mostly(started_at + self.choice(DURATIONS), None),
            "test_mode": self.mostly(False, True),
            "language": self.choice(["SQL", "Shell", None]),
            "frequency": self.choice(["Diaria", None]),
            "comment": self.choice(NAMES),
        }

    def registry_entry(self, _index: int) -> dict:
        timestamps = (
            None,
            utc("2024-01-31 02:59:59"),
            utc("2024-01-31 03:00"),
            self.recent_instant(),
        )
        return {
            "job": self.mostly(self.choice(JOBS[:11]), None, "Job_2", "retired"),
            "language": "Cobol",
            "last_run_at": self.choice(timestamps),
            "next_run_at": self.choice(timestamps),
            "comment": "as registered",
        }

    def segment(self, segment_key: str) -> dict:
        return make_catalog_row(
            segment_key,
            display_name=self.mostly(f"paso {segment_key}", "paso B3"),
            project_id=self.choice(PROJECTS),
            campaign_id=self.mostly(f"cmp-{segment_key}", "cmp-B6"),
            age_days=self.choice([-1, 0, 2, 2, 3, 30, 1000]),
            only_type=self.mostly(None, *TYPES),
            barred_types=self.choice(
                [None, [], ["UNIV", None], ["FIDE", "FIDE", "NEVER_SOLD"]]
            ),
            only_code=self.choice([None, self.choice(CODES)]),
            barred_code=self.choice([None, self.choice(CODES)]),
            unless_code=self.choice([None, self.choice(CODES)]),
        )

    def campaign(self, segment_key: str) -> dict:
        start_times = ("2024-01-30T15:00:00.000Z", "2023-12-31T02:00:00.000Z", "soon")
        schedule = {
            "start_time": self.mostly(*start_times),
            "end_time": "2024-05-01T08:16:00.000Z",
            "frequency": self.mostly("MONTHLY", "ONCE"),
        }
        return {
            "campaign_id": f"cmp-{segment_key}",
            "project_id": self.mostly(*PROJECTS),
            "name": self.choice(["old name", None]),
            "is_paused": self.choice([True, False]),
            "schedule": self.mostly(schedule, {}, None),
            "segment_id": "old-segment",
            "tokens": self.choice([None, [], [self.token(), None], [self.token()] * 2]),
        }


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomRowGenerator(seed)
    catalog = WELCOME_CATALOG + [
        generator.segment(key) for key in ("01", "a/b=c %", "x:y", "Z", "z2")
    ]
    campaign_segment_keys = [*(row["segment"] for row in catalog[1:]), "other"]
    source_load_entry = {"job": "source_load", "last_run_at": utc("2024-01-31 07:00")}
    return {
        "users": generator.rows(120, generator.user),
        "contacts": generator.rows(700, generator.contact),
        "subscriptions": generator.rows(400, generator.subscription),
        "order_lines": generator.rows(800, generator.order_line),
        "hard_bounces": generator.rows(60, generator.bounce),
        "endpoints": generator.rows(600, generator.endpoint),
        "staged_records": generator.rows(600, generator.staged_record),
        "run_attempts": generator.rows(500, generator.attempt),
        "run_registry": [
            *generator.rows(25, generator.registry_entry),
            source_load_entry,
        ],
        "segment_catalog": catalog,
        "campaigns": [generator.campaign(key) for key in campaign_segment_keys],
        "fallback_recipients": [{"email": " Desk@Staff.test\t", "name": " the DESK "}]
        * 2
        + [{}],
    }
