"""URI builders for resources in the analytics service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, conv, lit, lpad, sha2, to_json


def object_uri(tenant: Column, object_id: Column) -> Column:
    """Build the URI ``/<tenant>/obj/<object_id>``."""
    return concat(lit("/"), tenant, lit("/obj/"), object_id)


def setting_uri(tenant: Column, key: Column) -> Column:
    """Build the URI ``/<tenant>/metadata/<key>``."""
    return concat(lit("/"), tenant, lit("/metadata/"), key)


def new_object_uri(tenant: str, *content: Column) -> Column:
    """Generate an object URI from 120 bits of the content hash, so that it is deterministic across reruns."""
    digest = sha2(to_json(array(*content)), 256)
    id_parts = [
        lpad(conv(digest.substr(start, 15), 16, 10), 19, "0") for start in (1, 16)
    ]
    return object_uri(lit(tenant), concat(*id_parts))


def new_account_uri(login: Column) -> Column:
    """Generate an account URI from a hash of the login, so that it is deterministic across reruns."""
    return concat(lit("/account/"), sha2(login, 256).substr(1, 32))
