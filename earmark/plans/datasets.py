"""Base datasets shared by many jobs, each computed at most once per job."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earmark.operators import catalog, lookups, playlists, responses
from earmark.operators.libraries import Libraries
from earmark.operators.listener_models import is_valid_centroid
from earmark.operators.scaling import Scaler
from earmark.schemas import CATALOG_TABLES, FEATURES, TASTE_FEATURES
from earmark.session import run_concurrently
from earmark.sources.inputs import Source, read_table
from earmark.sources.scratch import checkpoint, stage
from earmark.sources.tables import TableStore


class Datasets:
    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    @cached_property
    def raw_catalog(self) -> list[DataFrame]:
        """The raw track and audio feature tables, as delivered by the upstream system."""
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in CATALOG_TABLES)
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """The cleaned catalog: one row per track with all 13 features present."""
        return stage(catalog.clean(*self.raw_catalog))

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.catalog, FEATURES)

    def pinned_scaler(
        self, tables: TableStore, name: str, keep_catalog: bool = True
    ) -> Scaler:
        """Load the scaler from table ``name``, fitting and saving it on a stream's first run.

        Reusing the scaler keeps distances comparable across runs. If ``keep_catalog`` is false, the
        cleaned catalog used for fitting is not staged for reuse.
        """
        scaler_table = tables.table(name)
        if scaler_table.exists():
            return Scaler.from_model(scaler_table.read())
        scaler = (
            self.scaler
            if keep_catalog
            else Scaler.fit(catalog.clean(*self.raw_catalog), FEATURES)
        )
        scaler_table.replace(
            self.spark.sql(
                f"SELECT {scaler.description(TASTE_FEATURES, 'zscore')} AS scaling"
            )
        )
        return scaler

    @cached_property
    def vectors(self) -> DataFrame:
        """Catalog tracks as (id, vector), scaled to the feature space of the saved taste models."""
        return self.catalog.selectExpr(
            "id", f"{self.scaler.vector(TASTE_FEATURES)} AS vector"
        )

    @cached_property
    def saved(self) -> Libraries:
        return Libraries.from_saved(
            self.table("saved_playlists"), self.table("saved_items")
        )

    @cached_property
    def listeners(self) -> DataFrame:
        """All listeners with a saved listing, including those with no playlist entries."""
        return self.table("saved_playlists").select("user_id").distinct()

    @cached_property
    def centroids(self) -> DataFrame:
        return self.table("saved_centroids").filter(
            is_valid_centroid(len(TASTE_FEATURES))
        )

    @cached_property
    def subscribed(self) -> Libraries:
        """The saved libraries of the listeners who have a model."""
        return self.saved.of(self.centroids)

    def subscribed_holdings(self) -> DataFrame:
        """Return the subscribers' holdings, preparing the catalog vectors concurrently."""
        return run_concurrently(
            self.spark, lambda: self.subscribed.holdings(), lambda: self.vectors
        )[0]

    @cached_property
    def known(self) -> DataFrame:
        """Subscriber tracks that exist in the catalog, as (id, user_id, weight, vector)."""
        # Unscaled features take far less storage than vectors, so stage them and scale on read.
        matched_holdings = stage(
            self.subscribed_holdings().join(
                self.catalog.select("id", *TASTE_FEATURES), "id"
            )
        )
        return matched_holdings.selectExpr(
            "id", "user_id", "weight", f"{self.scaler.vector(TASTE_FEATURES)} AS vector"
        )

    def parse(self, *kinds: str) -> DataFrame:
        """Parse responses of the given kinds (all by default), for jobs that read them only once."""
        return responses.parse_bodies(self.table("responses"), kinds or None)

    @cached_property
    def parsed(self) -> DataFrame:
        """All responses, parsed once and staged for jobs that read them several times."""
        return stage(self.parse())

    @cached_property
    def crawled(self) -> Libraries:
        """The libraries built from the crawled responses."""
        return build_crawled_libraries(self.parsed)

    @cached_property
    def fresh(self) -> DataFrame:
        """The fetched features of tracks in the crawled libraries, including incomplete rows."""
        return lookups.fetched_tracks(self.parsed).join(
            self.crawled.track_ids(), "id", "left_semi"
        )


class ListenerDatasets(Datasets):
    """Datasets with the crawl filtered to one listener. Unrelated listings and pages are never parsed."""

    def __init__(self, spark: SparkSession, source: Source, user_id: str | None):
        super().__init__(spark, source)
        self._user_id = user_id

    def parse(self, *kinds: str) -> DataFrame:
        raw_responses = self.table("responses")
        kind = col("kind")
        request_key = col("request_key")
        is_user_listing = (kind == "listing") & (request_key == self._user_id)
        # Safe to collect: a listing has at most 50 playlists.
        positions = playlists.get_playlist_positions(
            responses.parse_bodies(raw_responses.filter(is_user_listing), ["listing"])
        ).collect()
        is_user_page = (kind == "page") & request_key.isin(
            [row.playlist_id for row in positions]
        )
        # Keep all lookups, since any batch may contain the listener's tracks.
        filtered_responses = raw_responses.filter(
            is_user_listing | is_user_page | kind.isin(*responses.LOOKUP_KINDS)
        )
        return responses.parse_bodies(filtered_responses, kinds or None)


class SubscriberDatasets(Datasets):
    """Datasets with saved models filtered to the ``user_id`` values in ``users``. The catalog is not filtered."""

    def __init__(self, spark: SparkSession, source: Source, users: DataFrame):
        super().__init__(spark, source)
        self._wanted = users.select("user_id").distinct()

    @cached_property
    def centroids(self) -> DataFrame:
        return stage(
            Datasets(self.spark, self.source).centroids.join(
                self._wanted, "user_id", "left_semi"
            )
        )


def build_crawled_libraries(parsed: DataFrame) -> Libraries:
    positions, pages = run_concurrently(
        parsed.sparkSession,
        lambda: checkpoint(
            playlists.get_playlist_positions(parsed).drop("truncated").dropna()
        ),
        lambda: checkpoint(playlists.get_latest_pages(parsed)),
    )
    return Libraries(positions, playlists.page_entries(pages))
