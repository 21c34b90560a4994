"""Unpack a table of archived deliveries into a folder containing the original files."""

import re

from pyspark.sql import DataFrame

from ledgersieve.functions.sql import extend, named
from ledgersieve.storage import Location

# Encode dots too, or a name ending in .gz would be treated as a compressed file.
_ENCODED_NAME_SQL = (
    "regexp_replace(replace(url_encode(file_name), '+', '%20'), '[.](?!csv$)', '%2E')"
)

# File systems allow 255 bytes in a name; this leaves room for the delivery number.
_NAME_FITS_SQL = f"length({_ENCODED_NAME_SQL}) <= 230"
_NAME_DIGEST_SQL = "sha2(file_name, 256)"


def unpack_deliveries(deliveries_df: DataFrame, output_dir: str) -> str:
    """Write each row's ``content`` to the file ``<file_id>__<file_name>``; return ``output_dir``.

    Executors write each file under a hidden temporary name and then rename it, so task retries are
    idempotent and a job watching the folder never sees a partial file. Names that exceed the file
    name length limit are replaced by their SHA-256 digest.
    """
    spark = deliveries_df.sparkSession
    target = Location(spark, output_dir)
    target.make_folder()
    target_uri = re.sub(r"\As3[an]:", "s3:", target.uri)

    def write_files(batches):
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                temp_path = f"{root}/_draft-{uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_py())
                fs.move(temp_path, f"{root}/{name.as_py()}")
            yield batch.select(["name"])

    name_expr = f"concat(file_id, '__', IF({_NAME_FITS_SQL}, {_ENCODED_NAME_SQL}, {_NAME_DIGEST_SQL})) AS name"
    files_df = deliveries_df.selectExpr(name_expr, "binary(content) AS content")
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return output_dir


def restore_file_names(df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Restore each ``file_name`` that ``unpack_deliveries`` replaced with its digest."""
    long_names_df = deliveries_df.where(f"NOT {_NAME_FITS_SQL}").select(
        *named(file_name=_NAME_DIGEST_SQL, __full_name="file_name")
    )
    joined_df = df.join(long_names_df.distinct(), "file_name", "left")
    return extend(joined_df, file_name="coalesce(__full_name, file_name)").drop(
        "__full_name"
    )
