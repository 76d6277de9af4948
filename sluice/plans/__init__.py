"""The job catalog, job state, the loader, and the reports that run over them.

* :mod:`~sluice.plans.catalog` -- the catalog as a normalised plan; modes, connections, mappings, validation
* :mod:`~sluice.plans.state` -- moving windows, run stamps, the append-only state table
* :mod:`~sluice.plans.loads` -- :class:`~sluice.plans.loads.Loader`: checks, extracts, writes, commits
* :mod:`~sluice.plans.runs` -- whole-catalog and single-job runs, catch-up, shared-target drift
* :mod:`~sluice.plans.extracts` -- what a load reads: scans, selections, key ranges, computed columns
* :mod:`~sluice.plans.history` -- reports over the run log, and run windows compared with source rows
* :mod:`~sluice.plans.dryrun` -- what a run would do, without writing
"""
