"""Default dates and locations for jobs. No job depends on the system clock."""

from datetime import date

from docketry.scrapes import Scrape

RUN_DATE = date(2022, 12, 18)
PREVIOUS_RUN = date(2022, 12, 10)
CRAWL_DATE = date(2023, 1, 15)
RETRACTED_RUN = date(2023, 1, 1)

CASE_YEARS = (2020, 2021, 2022)
CURRENT_YEAR = CASE_YEARS[-1]
FIRST_DAY = date(CASE_YEARS[0], 1, 1)

# Past years are scraped less often than the current year.
EARLIER_YEARS_SCRAPED = date(2022, 11, 12)
ARCHIVED_SCRAPES = (
    Scrape(2020, date(2022, 9, 3)),
    Scrape(2021, date(2022, 6, 4)),
    Scrape(2022, date(2022, 12, 3)),
)

REPORT_START = date(CURRENT_YEAR, 1, 1)
REPORT_COUNTY = "Multnomah"
