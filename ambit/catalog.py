"""Registry of the jobs available from the CLI, keyed by name."""

from ambit.models import grouping, importance, land_use, prediction, similarity
from ambit.plans import (
    air_quality,
    buffers,
    context,
    csv_jobs,
    edits,
    exposure,
    features,
    locations,
    platforms,
    readings,
    refresh,
    roads,
    shapes,
    siting,
    surroundings,
    tiles,
    vectors,
)
from ambit.streaming import maps as map_streams
from ambit.streaming import readings as reading_streams

_JOB_FUNCTIONS = (
    locations.location_csv_import,
    locations.location_sets_union,
    locations.location_upsert,
    locations.location_constraint_report,
    locations.location_key_report,
    features.point_features_build,
    features.line_features_build,
    features.polygon_features_build,
    features.tag_value_counts,
    features.other_tags_features,
    features.land_use_patches,
    features.duplicate_features,
    shapes.geometry_decode,
    shapes.geometry_validity,
    shapes.geometry_to_mercator,
    shapes.geometry_flip_axes,
    shapes.feature_measures,
    shapes.polygon_repair,
    shapes.line_simplify,
    tiles.cell_context,
    tiles.feature_tile_store,
    tiles.regional_context_job,
    edits.map_edits_merge,
    buffers.planar_buffers,
    buffers.geodesic_buffers,
    buffers.buffer_overlaps,
    context.planar_context,
    context.stored_context_job,
    context.geodesic_pair_measures,
    context.geodesic_context,
    context.planar_geodesic_gap,
    context.resume_planar_context,
    csv_jobs.point_context_job,
    csv_jobs.line_context_job,
    csv_jobs.polygon_context_job,
    csv_jobs.result_folders_merge,
    refresh.context_refresh_locations,
    refresh.context_refresh_map,
    refresh.context_run_diff,
    platforms.platform_comparison,
    vectors.context_vectors,
    vectors.context_scaled,
    vectors.grid_context_vectors,
    vectors.context_rings,
    vectors.approx_context_quantiles,
    surroundings.buffer_feature_pairs,
    surroundings.clipped_lines,
    surroundings.clipped_polygons,
    surroundings.land_use_mix,
    surroundings.enclosing_polygons,
    surroundings.nearest_feature_distances,
    surroundings.district_land_cover,
    surroundings.unmonitored_amenities,
    surroundings.green_cover_dissolved,
    surroundings.approx_wide_context,
    surroundings.approx_features_covered,
    roads.radius_sweep,
    roads.nearest_major_road,
    roads.road_corridor_context,
    roads.district_road_lengths,
    roads.junction_counts,
    roads.road_components,
    roads.road_network_buffers,
    siting.nearest_sensors,
    siting.sensor_service_areas,
    siting.sensor_density_clusters,
    siting.sensor_thinning,
    siting.sensor_placement,
    readings.readings_load,
    readings.hourly_series,
    readings.reading_faults,
    readings.approx_pm25_percentiles,
    air_quality.neighbour_agreement,
    air_quality.district_daily_pm25,
    air_quality.pm25_idw_grid,
    air_quality.idw_leave_one_out,
    air_quality.pm25_variogram,
    air_quality.pm25_hotspots,
    air_quality.context_pm25_correlation,
    exposure.home_daily_exposure,
    exposure.pm25_kriging_grid,
    grouping.pm25_pattern_clusters,
    grouping.context_site_types,
    grouping.context_components,
    similarity.approx_similar_sensors,
    importance.context_feature_importance,
    land_use.land_use_regression,
    land_use.high_pm25_classifier,
    prediction.pm25_grid_prediction,
    prediction.pm25_from_similar_sites,
    prediction.pm25_forecast,
    map_streams.stream_location_context,
    map_streams.stream_tag_counts,
    map_streams.stream_stale_sensors,
    reading_streams.stream_hourly_pm25,
    reading_streams.stream_district_pm25,
    reading_streams.stream_pollution_episodes,
    reading_streams.stream_sensor_outages,
)

JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}
