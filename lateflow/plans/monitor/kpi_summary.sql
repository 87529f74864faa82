WITH orders AS (FROM raw_orders)
${headline_figures}
