from kerbstone.cli import main

main()
