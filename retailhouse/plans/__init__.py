"""Jobs that read and write warehouse tables: the storage layout, the
end-to-end warehouse run, report publishing and incremental refresh."""
