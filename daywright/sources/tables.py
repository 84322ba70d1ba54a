"""Plain Parquet tables written with the write-audit-publish pattern.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses the table.
These tables write to a staging folder and move the data into place only after it passes the audit.
Replaced data is archived, never deleted. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daywright.errors import TableNotFound, TargetExists
from daywright.sources.files import Folder

Audit = Callable[[DataFrame], None]
Properties = Mapping[str, object]
Partition = int | None

_METADATA_FILE = "_table.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FolderTable:
    """A path-based table for any Parquet reader, optionally partitioned by one integer column.

    The schema and properties are stored in ``_table.json``. Staged and replaced data is stored in
    the sibling folder ``_<name>.work``. A writer that updates partitions must call :meth:`recover`
    before reading.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        parent, _, self._name = Folder(spark, path).path.rpartition("/")
        self._parent, self._work = Folder(spark, f"{parent}/"), f"_{self._name}.work"
        self._partition_by = partition_by

    def __str__(self) -> str:
        return f"{self._parent.path}/{self._name}"

    def exists(self) -> bool:
        """Return whether a table exists at this path, including one written by another tool."""
        return self._parent.has(f"{self._home()}/{{{_METADATA_FILE},[!_.]*}}")

    def properties(self) -> Properties:
        """Return the properties stored with the current data."""
        return self._about().get("properties", {})

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is valid until they are replaced."""
        if metadata := self._about():
            return self._rows(
                self._home(), StructType.fromJson(metadata["schema"]), partitions
            )
        if partitions is None and self.exists():
            return self._spark.read.parquet(f"{self._parent.path}/{self._home()}")
        raise TableNotFound(f"nothing has been published at {self}")

    def replace(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        audit: Audit | None = None,
    ) -> None:
        """Overwrite the table with ``df``, unless ``audit`` raises on the staged data."""
        if any(
            "=" not in name for name in self._parent.subfolders(f"{self._name}/[!_.]*")
        ):
            raise TargetExists(
                f"{self} holds other folders, so it is no table to replace"
            )
        self._publish(self._stage(df, properties or {}, audit))

    def replace_partitions(
        self,
        df: DataFrame,
        emptied: Collection[Partition] = (),
        properties: Properties | None = None,
    ) -> None:
        """Overwrite the partitions in ``df``, and truncate any others listed in ``emptied``."""
        staging_dir = self._stage_part(df, properties)
        for partition in emptied:
            self._parent.create_folder(f"{staging_dir}/{self._folder_of(partition)}")
        self._publish(staging_dir, piecewise="folders")

    def append(self, df: DataFrame) -> set[Partition]:
        """Append ``df`` to a partitioned table and return the affected partitions."""
        staging_dir = self._stage_part(df)
        values = [
            name.partition("=")[2] for name in self._parent.names(f"{staging_dir}/*=*")
        ]
        self._publish(staging_dir, piecewise="files")
        return {None if value == _NULL_PARTITION else int(value) for value in values}

    def recover(self) -> "FolderTable":
        """Roll back an interrupted full overwrite and complete any interrupted partition update."""
        parent = self._parent
        pending = f"{self._work}/pending"
        if not parent.has(self._name):
            parent.move(f"{self._work}/outgoing", self._name)
        for kind, pattern in (
            ("folders", "[!.]*"),
            ("files", _METADATA_FILE),
            ("files", "*=*/[!.]*"),
        ):
            for entry in parent.paths(f"{pending}/{kind}", pattern):
                parent.move(f"{self._name}/{entry}", f"{pending}/old/{entry}")
                parent.move(f"{pending}/{kind}/{entry}", f"{self._name}/{entry}")
        for completed_dir in (f"{self._work}/outgoing", pending):
            parent.move(completed_dir, f"{self._work}/replaced-{uuid4().hex}")
        return self

    def _home(self) -> str:
        """Return the data folder, which is ``outgoing`` between the two renames of an overwrite."""
        return self._name if self._parent.has(self._name) else f"{self._work}/outgoing"

    def _about(self) -> dict:
        file = f"{self._home()}/{_METADATA_FILE}"
        return (
            json.loads(self._parent.read_text(file))
            if self._parent.has_file(file)
            else {}
        )

    def _folder_of(self, partition: Partition) -> str:
        return f"{self._partition_by}={_NULL_PARTITION if partition is None else partition}"

    def _rows(
        self,
        table_dir: str,
        schema: StructType,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        paths = [base := f"{self._parent.path}/{table_dir}"]
        if partitions is not None:
            partition_dirs = set(self._parent.names(f"{table_dir}/*=*")) & set(
                map(self._folder_of, partitions)
            )
            paths = [f"{base}/{name}" for name in partition_dirs]
        return (
            self._spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*paths)
            .to(schema)
        )

    def _stage(
        self, df: DataFrame, properties: Properties, audit: Audit | None = None
    ) -> str:
        schema = df.schema.toNullable()
        with self._parent.staging(f"{self._work}/staged-") as staging_dir:
            df.write.parquet(
                f"{self._parent.path}/{staging_dir}", partitionBy=self._partition_by
            )
            if audit:
                audit(self._rows(staging_dir, schema))
            metadata = {"schema": schema.jsonValue(), "properties": dict(properties)}
            self._parent.create_text(
                f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata)
            )
        return staging_dir

    def _publish(self, staging_dir: str, piecewise: str | None = None) -> None:
        """Swap in the staged table, or let :meth:`recover` commit its partitions or files."""
        try:
            if self.recover().exists() and piecewise:
                self._parent.move(staging_dir, f"{self._work}/pending/{piecewise}")
            else:
                self._parent.move(self._name, f"{self._work}/outgoing")
                self._parent.move(staging_dir, self._name)
        finally:
            self.recover()

    def _stage_part(self, df: DataFrame, properties: Properties | None = None) -> str:
        if not self.recover()._about() and self.exists():
            raise TargetExists(
                f"{self} holds files from elsewhere, which can only be replaced"
            )
        return self._stage(df, {**self.properties(), **(properties or {})})


class CatalogTable:
    """A catalog table backed by a :class:`FolderTable` and readable with ``spark.table``."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name

    def __str__(self) -> str:
        return self._name

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self._spark.catalog.tableExists(self._name)

    def properties(self) -> Properties:
        """Return the properties of the current data. Empty for a table created by another tool."""
        return folder_table.properties() if (folder_table := self._folder()) else {}

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the result."""
        if not self.exists():
            raise TableNotFound(f"there is no table {self}")
        return (
            self._folder().read()
            if self.properties()
            else self._spark.table(self._name)
        )

    def replace(
        self, df: DataFrame, properties: Properties, audit: Audit | None = None
    ) -> None:
        """Overwrite the table with ``df``, unless ``audit`` raises on the staged data.

        An existing table that was created by another tool or has a different schema is renamed to
        ``<name>_replaced_<id>``. The properties are copied to the catalog, with ``description`` as
        the table comment.
        """
        catalog = self._spark.catalog
        suffix = uuid4().hex[:12]
        database, _, table = self._name.rpartition(".")
        database_uri = catalog.getDatabase(
            database or catalog.currentDatabase()
        ).locationUri
        folder_table = FolderTable(self._spark, f"{database_uri}/{table}-{suffix}")
        folder_table.replace(df, properties, audit)

        params = {"description": "", **properties, "location": folder_table}
        params = {key: str(value) for key, value in params.items()}
        properties_sql = ", ".join(f"'daywright.{key}' = :{key}" for key in properties)
        if self.properties() and self.read().dtypes == df.dtypes:
            self._sql("ALTER TABLE", "SET LOCATION :location", params)
            metadata_sql = (
                f"SET TBLPROPERTIES (comment = :description, {properties_sql})"
            )
            self._sql("ALTER TABLE", metadata_sql, params)
        else:
            if self.exists():
                rename_params = {"aside": f"{self._name}_replaced_{suffix}"}
                self._sql("ALTER TABLE", "RENAME TO IDENTIFIER(:aside)", rename_params)
            metadata_sql = f"COMMENT :description TBLPROPERTIES ({properties_sql})"
            storage_sql = f"USING parquet LOCATION :location {metadata_sql}"
            self._sql(
                "CREATE TABLE",
                f"({df.schema.toNullable().toDDL()}) {storage_sql}",
                params,
            )
        catalog.refreshTable(self._name)

    def _folder(self) -> FolderTable | None:
        details = (
            self._sql("DESCRIBE TABLE EXTENDED", "", {}).collect()
            if self.exists()
            else []
        )
        location = {row.col_name: row.data_type for row in details}.get("Location")
        return location and FolderTable(self._spark, location)

    def _sql(self, command: str, clauses: str, params: Mapping[str, str]) -> DataFrame:
        statement = f"{command} IDENTIFIER(:table) {clauses}"
        return self._spark.sql(statement, {"table": self._name, **params})


Table = FolderTable | CatalogTable


def open_table(
    spark: SparkSession, path: str | None = None, table: str | None = None
) -> Table:
    """Return the folder table at ``path`` or the catalog table named ``table``."""
    if (path is None) == (table is None):
        raise ValueError("give either a path or a table name")
    return CatalogTable(spark, table) if path is None else FolderTable(spark, path)
