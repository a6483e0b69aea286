"""foglamp: incident, weather and area analytics on Spark.

Layers:

* ``sources``   - readers for the raw landing tables and writers for published ones
* ``functions`` - column expressions (cleansing rules, spherical geometry)
* ``operators`` - reusable DataFrame operators (keys, spatial joins, statistics, checks)
* ``plans``     - end-to-end jobs: cleanse, star schema, reporting marts, analyses
* ``streaming`` - continuous and incremental loading of arriving incident records
* ``jobs``      - one callable per published dataset, taking (spark, landing_folder)
"""

__version__ = "0.1.0"
