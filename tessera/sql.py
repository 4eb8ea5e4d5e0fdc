"""Reference SQL of the queries whose result plain SQL states, keyed by query name.

Each statement is written for DuckDB over the tables of a data folder registered
as views under their names; the tests run them next to the Spark jobs.
"""

from tessera.functions.standardize import CLEAN_EMAIL_SQL, CLEAN_PHONE_SQL, PARSE_TIMESTAMPS_SQL
from tessera.operators.profiling import SHOP_COLUMN_PROFILE_SQL, SHOP_VALUE_COUNTS_SQL
from tessera.plans.audience import ARTIST_RECOMMENDATIONS_SQL, RELATED_ARTISTS_SQL
from tessera.plans.charts import ARTIST_ROYALTIES_SQL, WEEKLY_CHART_SQL
from tessera.plans.identity import (
    FOLD_PRODUCT_NAMES_SQL,
    HOMOGLYPH_GROUPS_SQL,
    ID_CHAINS_SQL,
    PRODUCT_TWIN_GROUPS_SQL,
)
from tessera.plans.music import (
    ARTIST_MONTHLY_SERIES_SQL,
    DEDUP_LISTENS_SQL,
    DURATION_PLAY_CORRELATION_SQL,
    GENRE_REGION_LISTENS_SQL,
    IMPUTE_MEAN_SQL,
    MONTHLY_LISTENS_SQL,
    SONG_PLAY_PERCENT_RANK_SQL,
    TOP_ALBUM_IN_GENRE_SQL,
    TOP_COLLAB_ALBUM_SQL,
    TOP_PERCENTILE_ARTIST_SQL,
)
from tessera.plans.quality import DEDUP_EXACT_ROWS_SQL, NULL_CENSUS_SQL


def reference_sql() -> dict[str, str]:
    return {
        "dedup_exact_rows": DEDUP_EXACT_ROWS_SQL,
        "fold_homoglyphs": FOLD_PRODUCT_NAMES_SQL,
        "homoglyph_groups": HOMOGLYPH_GROUPS_SQL,
        "product_twin_groups": PRODUCT_TWIN_GROUPS_SQL,
        "id_chains": ID_CHAINS_SQL,
        "value_counts": SHOP_VALUE_COUNTS_SQL,
        "dedup_listens": DEDUP_LISTENS_SQL,
        "monthly_listens": MONTHLY_LISTENS_SQL,
        "genre_region_listens": GENRE_REGION_LISTENS_SQL,
        "song_play_percent_rank": SONG_PLAY_PERCENT_RANK_SQL,
        "top_percentile_artist": TOP_PERCENTILE_ARTIST_SQL,
        "top_album_in_genre": TOP_ALBUM_IN_GENRE_SQL,
        "top_collab_album": TOP_COLLAB_ALBUM_SQL,
        "impute_mean": IMPUTE_MEAN_SQL,
        "related_artists": RELATED_ARTISTS_SQL,
        "artist_recommendations": ARTIST_RECOMMENDATIONS_SQL,
        "weekly_chart": WEEKLY_CHART_SQL,
        "artist_royalties": ARTIST_ROYALTIES_SQL,
        "correlation": DURATION_PLAY_CORRELATION_SQL,
        "monthly_series": ARTIST_MONTHLY_SERIES_SQL,
        "clean_email": CLEAN_EMAIL_SQL,
        "clean_phone": CLEAN_PHONE_SQL,
        "parse_timestamps": PARSE_TIMESTAMPS_SQL,
        "null_census": NULL_CENSUS_SQL,
        "column_profile": SHOP_COLUMN_PROFILE_SQL,
    }
