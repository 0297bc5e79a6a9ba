"""Jobs that publish the tables behind the dashboards."""
