-- uses: price_histograms
SELECT * EXCLUDE (scale) FROM price_histograms WHERE scale = 'log'
