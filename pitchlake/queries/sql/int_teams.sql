SELECT DISTINCT club.id AS team_id,
       club.area.id AS area_id, club.area.name AS area_name, club.area.code AS area_code, club.area.flag AS area_flag,
       club.name AS team_name, club.shortName AS team_short_name, club.tla AS team_tla, club.crest AS team_crest,
       club.address AS team_address, club.website AS team_website, club.founded AS team_founded,
       club.clubColors AS team_club_colors, club.venue AS team_venue
FROM listed_teams
