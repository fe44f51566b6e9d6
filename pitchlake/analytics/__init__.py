"""Reports on competitions, teams and players.

Reports read the entity tables and join labels last. The fact tables would also work when all checks
pass, but an id with conflicting attributes fans out fact rows and would inflate every total.
"""
