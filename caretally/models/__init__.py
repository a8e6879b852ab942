"""Models fitted on the fact table: peer groups, demand forecasts and cost estimates."""
