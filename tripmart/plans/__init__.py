"""Jobs: operators wired to storage.

Each ``run_*`` function takes a Spark session and the folder the trip files
and code tables are delivered to, builds whatever earlier layers it needs
(raw, silver, warehouse, model) in a :class:`~tripmart.sources.storage.Workspace`,
and returns its result as a DataFrame. Layers are built once per workspace
and reused by later jobs.
"""
