"""Labels derived from app ids, tracking codes and alert categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pushlens.functions.text import _col

# Exact app ids of the three web properties; every other id is app traffic.
WEB_PLATFORMS = {"scoreline_web": "desktop", "scoreline_mweb": "mweb", "scoreline_amp": "amp"}
# Hit types that qualify a web visit besides a page name: page view and link clicks.
QUALIFYING_HIT_TYPES = [0, 10, 11, 12]


def device_os(app_id: Column | str) -> Column:
    """'iOS', 'Android' or 'Other' by case-sensitive substring; NULL gives 'Other'."""
    c = _col(app_id)
    return F.when(c.contains("ios"), "iOS").when(c.contains("android"), "Android").otherwise("Other")


def platform_key(app_id: Column | str) -> Column:
    """Join key 'ios', 'android' or 'other' from the lower-cased app id."""
    c = F.lower(_col(app_id))
    return F.when(c.contains("ios"), "ios").when(c.contains("android"), "android").otherwise("other")


def tracking_arena(tracking_code: Column | str) -> Column:
    """Second '|'-separated field of a code with five or more fields, else 'na'.

    An empty second field stays ''.  A code holding a line feed, or NULL,
    gives 'na'.
    """
    c = _col(tracking_code)
    parts = F.split(c, r"\|", -1)
    ok = c.isNotNull() & ~c.contains("\n") & (F.size(parts) >= 5)
    return F.when(ok, F.get(parts, 1)).otherwise("na")


def category_arena(category: Column | str) -> Column:
    """Everything after the first comma, untrimmed; 'na' without a comma, with a line feed, or NULL."""
    c = _col(category)
    ok = c.isNotNull() & c.contains(",") & ~c.contains("\n")
    return F.when(ok, F.get(F.split(c, ",", 2), 1)).otherwise("na")


def category_kind(category: Column | str) -> Column:
    """The part of a category before its first comma."""
    return F.get(F.split(_col(category), ",", 2), 0)


def web_platform(app_id: Column | str) -> Column:
    """'desktop', 'mweb' or 'amp' for the exact web app ids, else 'app' (NULL included)."""
    c = _col(app_id)
    out = None
    for app, label in WEB_PLATFORMS.items():
        out = F.when(c == app, label) if out is None else out.when(c == app, label)
    return out.otherwise("app")


def qualifies_web_visit(hit_type: Column | str = "hit_type", page_name: Column | str = "page_name") -> Column:
    """A hit that counts a web visit: a page view, a link click or any page name."""
    return F.coalesce(_col(hit_type).isin(QUALIFYING_HIT_TYPES), F.lit(False)) | _col(page_name).isNotNull()


def is_page_event(hit_type: Column | str = "hit_type", page_name: Column | str = "page_name") -> Column:
    """1 when the hit is a page view or has any page name, else 0; never NULL."""
    cond = F.coalesce(_col(hit_type) == 0, F.lit(False)) | _col(page_name).isNotNull()
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
