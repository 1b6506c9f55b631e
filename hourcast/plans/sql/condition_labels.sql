-- WMO weather interpretation codes and the labels that reports show for them.
SELECT * FROM (VALUES
    (0, 'Clear sky'), (1, 'Mainly clear'), (2, 'Partly cloudy'), (3, 'Overcast'),
    (45, 'Fog'), (48, 'Depositing rime fog'),
    (51, 'Light drizzle'), (53, 'Moderate drizzle'), (55, 'Dense drizzle'),
    (61, 'Slight rain'), (63, 'Moderate rain'), (65, 'Heavy rain'),
    (71, 'Slight snow fall'), (73, 'Moderate snow fall'), (75, 'Heavy snow fall')
) AS known(weather_code, label)
