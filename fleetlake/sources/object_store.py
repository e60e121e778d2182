"""Settings that point lake reads, writes and checkpoints at an S3-compatible store."""

from __future__ import annotations

import os


def object_store_conf(endpoint: str, path_style: bool = True, ssl: bool = False,
                      connect_timeout_ms: int = 5000, socket_timeout_ms: int = 10000,
                      access_key: str | None = None, secret_key: str | None = None) -> dict[str, str]:
    """``spark.hadoop.fs.s3a.*`` settings for an S3-compatible endpoint.

    Keys default to the standard AWS environment variables, so none is
    written into code or job arguments. Paths then use the ``s3a://`` scheme.
    """
    access_key = access_key if access_key is not None else os.environ.get("AWS_ACCESS_KEY_ID", "")
    secret_key = secret_key if secret_key is not None else os.environ.get("AWS_SECRET_ACCESS_KEY", "")
    prefix = "spark.hadoop.fs.s3a."
    return {
        prefix + "endpoint": endpoint,
        prefix + "path.style.access": str(path_style).lower(),
        prefix + "connection.ssl.enabled": str(ssl).lower(),
        prefix + "connection.establish.timeout": str(connect_timeout_ms),
        prefix + "connection.timeout": str(socket_timeout_ms),
        prefix + "access.key": access_key,
        prefix + "secret.key": secret_key,
        prefix + "impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
